-- Departments ranked by their median autonomy.
SELECT nombre_departamento, count(*) AS n,
       avg(ratio_autonomia) AS mean_ratio, median(ratio_autonomia) AS median_ratio,
       sum(monto_recursos_propios)::DOUBLE / nullif(sum(monto_total_sin_deuda), 0) AS pooled_ratio,
       row_number() OVER (ORDER BY median_ratio DESC, nombre_departamento)::INTEGER AS rank_most,
       row_number() OVER (ORDER BY median_ratio, nombre_departamento)::INTEGER AS rank_least
FROM regional_autonomy
WHERE ratio_autonomia IS NOT NULL AND nombre_departamento IS NOT NULL
GROUP BY nombre_departamento
