-- Mean compliance where over 5% of all staff work on taxes, against the rest.
WITH gaps AS (
    SELECT clasificacion, count(*) FILTER (high) AS n_high, count(*) FILTER (NOT high) AS n_low,
           avg(compliance) FILTER (high) AS mean_high,
           avg(compliance) FILTER (NOT high) AS mean_low,
           mean_high - mean_low AS gap
    FROM (SELECT *, pct_personal_tributario > 0.05 AS high FROM stratified_structure)
    WHERE high IS NOT NULL AND NOT flag_personal_inconsistente
    GROUP BY clasificacion
)
SELECT *, coalesce(gap * (SELECT gap FROM gaps WHERE clasificacion = '(all)') < 0, false)
       AS reverses
FROM gaps
