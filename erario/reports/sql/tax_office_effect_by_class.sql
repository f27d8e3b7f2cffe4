-- Mean compliance with a tax office, against without one.
WITH gaps AS (
    SELECT clasificacion, count(*) FILTER (office) AS n_with,
           count(*) FILTER (NOT office) AS n_without,
           avg(compliance) FILTER (office) AS mean_with,
           avg(compliance) FILTER (NOT office) AS mean_without,
           mean_with - mean_without AS gap
    FROM (SELECT *, tiene_area_tributaria = '1' AS office FROM stratified_structure)
    WHERE tiene_area_tributaria IN ('1', '2')
    GROUP BY clasificacion
)
SELECT *, coalesce(gap * (SELECT gap FROM gaps WHERE clasificacion = '(all)') < 0, false)
       AS reverses
FROM gaps
