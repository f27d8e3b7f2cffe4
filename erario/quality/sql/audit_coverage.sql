-- The years that each place lacks in each fact table.
SELECT table_name, ubigeo, count(*)::INTEGER AS n_years,
       coalesce(array_to_string(
           list_filter([2022, 2023, 2024, 2025], lambda y: NOT list_contains(list(ano), y)), ','
       ), '') AS missing_years,
       count(*) = 4 AS complete
FROM fact_keys
WHERE ano BETWEEN 2022 AND 2025
GROUP BY table_name, ubigeo
