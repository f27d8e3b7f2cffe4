-- The correlation of each structural factor with compliance.
SELECT clasificacion, factor, count(x) AS n,
       CASE WHEN count(x) >= 3 AND count(DISTINCT x) > 1
             AND count(DISTINCT compliance) FILTER (x IS NOT NULL) > 1
            THEN corr(compliance, x) END AS correlation
FROM stratified_structure
UNPIVOT INCLUDE NULLS (x FOR factor IN (COLUMNS('^personal_|^pct_|^cantidad_')))
GROUP BY clasificacion, factor
