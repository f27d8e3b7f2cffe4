-- Mean and median compliance by macro-region, class and year, with totals.
WITH labelled AS (
    SELECT coalesce(macro_region, '(none)') AS region, coalesce(clasificacion, '(none)') AS class,
           ano::TEXT AS year_label, compliance
    FROM credible_compliance
    LEFT JOIN dim_geography USING (prefijo_ubigeo)
)
SELECT coalesce(region, '(all)') AS macro_region, coalesce(class, '(all)') AS clasificacion,
       coalesce(year_label, '(all)') AS period, count(*) AS n,
       avg(compliance) AS mean_compliance, median(compliance) AS median_compliance
FROM labelled
GROUP BY CUBE (region, class, year_label)
HAVING n > 0
