-- Rows and places per province prefix that the geography lacks.
SELECT table_name, left(ubigeo, 4) AS prefijo_ubigeo,
       count(*) AS n_rows, count(DISTINCT ubigeo) AS n_places
FROM (SELECT * FROM fact_keys UNION ALL SELECT 'silver_revenue', ubigeo, ano_doc
    FROM silver_revenue)
WHERE ubigeo IS NOT NULL AND left(ubigeo, 4) NOT IN (SELECT g.prefijo_ubigeo FROM dim_geography g)
GROUP BY ALL
