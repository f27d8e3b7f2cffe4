-- Billed and collected tax per year of the places present in all four years.
SELECT ano, count(*) AS n, sum(due) AS billed, sum(paid) AS collected,
       collected::DOUBLE / nullif(billed, 0) AS compliance,
       count(*) FILTER (flag_sin_reporte_recaudacion) AS n_uncollected
FROM tax_states
WHERE ubigeo IN (SELECT ubigeo FROM tax_states GROUP BY ubigeo HAVING count(*) = 4)
GROUP BY ano
