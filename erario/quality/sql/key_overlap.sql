-- The places of each source that another source has in the same year.
WITH places (source, ubigeo, ano) AS (
    SELECT 'silver_revenue', ubigeo, ano_doc FROM silver_revenue
    UNION SELECT 'silver_property_tax', ubigeo, ano_estadistica FROM silver_property_tax
    UNION SELECT 'silver_survey', ubigeo, ano FROM silver_survey
)
SELECT here.source, other_source, here.ano, count(*) AS n_places, count(there.ubigeo) AS n_matched,
       count(there.ubigeo) / count(*) AS match_rate
FROM places here
JOIN unnest(['silver_revenue', 'silver_property_tax', 'silver_survey']) AS others (other_source)
  ON other_source != here.source
LEFT JOIN places there
       ON there.source = other_source AND there.ubigeo = here.ubigeo AND there.ano = here.ano
WHERE here.ubigeo IS NOT NULL
GROUP BY ALL
