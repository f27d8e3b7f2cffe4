-- The latest names and non-zero amounts of each entity and year, with its class.
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY round_no, line_no) AS recency FROM annual_filings
), resolved AS (
    SELECT ano_estadistica, sec_ejec,
           arg_max(COLUMNS('^ubigeo$|^.*_nombre$'), recency) AS "\0",
           coalesce(arg_max(nullif(COLUMNS('^mon_.*'), 0), standing), 0) AS "\0"
    FROM ordered
    GROUP BY ano_estadistica, sec_ejec
), classes AS (
    SELECT * FROM entity_classes
    QUALIFY row_number() OVER (PARTITION BY sec_ejec, ano_aplicacion ORDER BY line_no) = 1
)
SELECT r.*,
       (mon_recaudactual_ordin + mon_recaudactual_coac)::DOUBLE
           / nullif(mon_emisionpredial_afecto, 0)::DOUBLE AS cumplimiento_meta_predial,
       coalesce(cumplimiento_meta_predial > 2, false) AS flag_cumplimiento_atipico,
       mon_emisionpredial_afecto > 0 AND mon_emisionpredial_afecto < 10000
           AS flag_emision_sospechosa,
       c.clasificacion, c.tipo_meta, c.ano_aplicacion AS ano_clasificacion
FROM resolved r
LEFT JOIN classes c
       ON c.sec_ejec = r.sec_ejec
      AND c.clasificacion IS NOT NULL
      AND c.ano_aplicacion BETWEEN r.ano_estadistica AND r.ano_estadistica + 2
QUALIFY row_number() OVER (PARTITION BY r.sec_ejec, ano_estadistica ORDER BY c.ano_aplicacion) = 1
