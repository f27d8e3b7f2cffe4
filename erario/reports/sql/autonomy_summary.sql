-- Mean and median autonomy by macro-region and year, with totals.
SELECT coalesce(region, '(all)') AS macro_region, coalesce(year_label, '(all)') AS period,
       count(*) AS n, avg(ratio_autonomia) AS mean_ratio, median(ratio_autonomia) AS median_ratio
FROM regional_autonomy
WHERE ratio_autonomia IS NOT NULL
GROUP BY CUBE (region, year_label)
HAVING n > 0
