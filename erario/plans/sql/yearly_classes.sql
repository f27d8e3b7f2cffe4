-- The first row of each entity and year, if it has a class.
SELECT * FROM entity_classes
WHERE sec_ejec IS NOT NULL AND ano_aplicacion IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY sec_ejec, ano_aplicacion)
    AND clasificacion IS NOT NULL
