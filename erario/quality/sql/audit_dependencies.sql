-- Codes that go with several values of what they should determine.
WITH pairs (rule, determinant, dependent) AS (
    SELECT 'prefix_names', left(ubigeo, 4), [departamento_ejecutora_nombre,
           provincia_ejecutora_nombre]
    FROM silver_revenue
    UNION ALL SELECT 'place_year_entity', ubigeo || '/' || ano_estadistica, [sec_ejec]
              FROM silver_property_tax
    UNION ALL SELECT 'entity_place', sec_ejec, [ubigeo] FROM tax_filings
), variants AS (
    SELECT *, count(*) AS n
    FROM pairs
    WHERE determinant IS NOT NULL AND list_count(dependent) = len(dependent)
    GROUP BY ALL
)
SELECT rule, determinant, count(*) AS n_values, sum(n)::BIGINT AS n_rows,
       (sum(n) - max(n))::BIGINT AS n_minority
FROM variants
GROUP BY ALL
HAVING n_values > 1
