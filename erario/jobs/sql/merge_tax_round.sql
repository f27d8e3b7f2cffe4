-- The fully resolved figures, compared with those known before the reporting rounds of 2025.
WITH earlier AS (
    SELECT sec_ejec, ano_estadistica,
           arg_max(ubigeo, (round_no, line_no)) AS ubigeo,
           coalesce(arg_max(nullif(COLUMNS('^mon_.*'), 0), standing), 0) AS "\0"
    FROM annual_filings
    WHERE coalesce(ano_aplicacion < 2025, true)
    GROUP BY sec_ejec, ano_estadistica
), merged AS (
    SELECT sec_ejec, ano_estadistica, ubigeo, COLUMNS('^mon_'), cumplimiento_meta_predial
    FROM silver_property_tax
), same AS (
    SELECT * EXCLUDE (cumplimiento_meta_predial) FROM merged INTERSECT SELECT * FROM earlier
)
SELECT merged.*,
       CASE WHEN earlier.sec_ejec IS NULL THEN 'inserted'
            WHEN same.sec_ejec IS NULL THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM merged
LEFT JOIN earlier USING (sec_ejec, ano_estadistica)
LEFT JOIN same USING (sec_ejec, ano_estadistica)
