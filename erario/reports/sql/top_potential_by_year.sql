-- The ten largest cases per year and overall.
SELECT period,
       row_number() OVER (PARTITION BY period ORDER BY potencial_no_aprovechado DESC, ubigeo, ano)
           ::INTEGER AS position,
       ubigeo, ano, municipio_etiqueta, clasificacion, potencial_no_aprovechado
FROM (SELECT *, unnest([ano::TEXT, '(all)']) AS period FROM untapped_cases)
QUALIFY position <= 10
