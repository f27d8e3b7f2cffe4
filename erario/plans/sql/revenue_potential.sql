-- Each tax row's gap to the third quartile of its class and year.
WITH benchmarks AS (
    SELECT clasificacion, ano, quantile_cont(compliance, 0.75) AS benchmark
    FROM credible_compliance
    GROUP BY ALL
)
SELECT ubigeo, ano, prefijo_ubigeo, municipalidad_nombre, municipio_etiqueta, clasificacion,
       cumplimiento_meta_predial, benchmark AS p75_cumplimiento_grupo,
       (benchmark * nullif(mon_emisionpredial_afecto, 0) - mon_recaudactual_total)
           ::DECIMAL(28, 6)::DECIMAL(18, 2) AS potencial_no_aprovechado,
       flag_cumplimiento_atipico,
       coalesce(benchmark = 0, true) AS flag_grupo_sin_referencia,
       flag_emision_atipica_alta
FROM tax_compliance
LEFT JOIN benchmarks USING (clasificacion, ano)
