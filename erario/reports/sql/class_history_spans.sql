-- Runs of consecutive years with the same class.
WITH islands AS (
    SELECT *, ano_aplicacion - row_number() OVER (
        PARTITION BY sec_ejec, clasificacion ORDER BY ano_aplicacion
    ) AS island
    FROM yearly_classes
)
SELECT sec_ejec, min(ano_aplicacion) AS first_year, max(ano_aplicacion) AS last_year, clasificacion,
       lag(clasificacion) OVER (PARTITION BY sec_ejec ORDER BY first_year) AS previous_class,
       first_year = max(first_year) OVER (PARTITION BY sec_ejec) AS is_latest
FROM islands
GROUP BY sec_ejec, clasificacion, island
