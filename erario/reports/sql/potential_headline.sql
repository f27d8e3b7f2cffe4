-- Untapped tax by macro-region and year, with totals.
WITH labelled AS (
    SELECT coalesce(macro_region, '(none)') AS region, ano::TEXT AS year_label,
           potencial_no_aprovechado
    FROM untapped_cases
    LEFT JOIN dim_geography USING (prefijo_ubigeo)
)
SELECT coalesce(region, '(all)') AS macro_region, coalesce(year_label, '(all)') AS period,
       count(*) AS n, sum(potencial_no_aprovechado) AS potential,
       potential::DOUBLE / if(year_label IS NULL, 4, 1) AS yearly_average
FROM labelled
GROUP BY CUBE (region, year_label)
HAVING n > 0
