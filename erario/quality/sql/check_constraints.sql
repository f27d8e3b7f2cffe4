-- Violations per table, rule and column.
WITH violations (table_name, violation) AS (
    SELECT table_name, unnest(broken) FROM load_verdicts
    UNION ALL SELECT 'tax_compliance', 'key:ubigeo' FROM silver_property_tax
              WHERE ubigeo IS NOT NULL
              QUALIFY sec_ejec > min(sec_ejec) OVER (PARTITION BY ubigeo, ano_estadistica)
    UNION ALL SELECT 'dim_geography', 'not_null:macro_region' FROM province_spellings
              WHERE macro_region IS NULL GROUP BY prefijo_ubigeo
    UNION ALL SELECT 'dim_geography', 'key:prefijo_ubigeo' FROM province_spellings
              GROUP BY prefijo_ubigeo HAVING count(*) > 1
)
SELECT table_name, split_part(violation, ':', 1) AS rule,
       split_part(violation, ':', 2) AS column_name,
       count(*) AS n
FROM violations
GROUP BY ALL
