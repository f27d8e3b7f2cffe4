-- Municipality-years for every class and macro-region.
WITH labelled AS (
    SELECT coalesce(clasificacion, '(none)') AS clasificacion,
           coalesce(macro_region, '(none)') AS region
    FROM tax_compliance
    LEFT JOIN dim_geography USING (prefijo_ubigeo)
), cells AS (
    SELECT clasificacion, macro_region, count(*) FILTER (region = macro_region) AS n
    FROM (SELECT *, unnest((SELECT list(DISTINCT region) FROM labelled)) AS macro_region
        FROM labelled)
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY clasificacion) AS share_of_class,
       n / sum(n) OVER (PARTITION BY macro_region) AS share_of_region
FROM cells
