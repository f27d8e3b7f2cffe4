-- Each province's main indicators per year.
SELECT prefijo_ubigeo, nombre_departamento, nombre_provincia, macro_region, ano,
       coalesce(sum(received), 0) AS revenue,
       sum(own)::DOUBLE / nullif(revenue, 0) AS autonomy,
       sum(canon)::DOUBLE / nullif(revenue, 0) AS canon_share,
       count(due) AS n_filings, coalesce(sum(due), 0) AS billed,
       sum(paid)::DOUBLE / nullif(billed, 0) AS compliance, coalesce(sum(shortfall), 0) AS untapped
FROM place_amounts
JOIN dim_geography USING (prefijo_ubigeo)
GROUP BY prefijo_ubigeo, nombre_departamento, nombre_provincia, macro_region, ano
