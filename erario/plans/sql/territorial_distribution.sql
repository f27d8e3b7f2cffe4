-- Budget and revenue of the lines whose province and level are known.
SELECT macro_region, nombre_departamento, nivel_gobierno_nombre, ano_doc AS ano,
       coalesce(sum(COLUMNS('^monto_.*')), 0)::DECIMAL(18, 2) AS "\0"
FROM silver_revenue
JOIN dim_geography ON left(ubigeo, 4) = prefijo_ubigeo
WHERE nivel_gobierno_nombre IS NOT NULL
GROUP BY ALL
