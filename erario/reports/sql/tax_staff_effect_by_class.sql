-- Compliance by size of the tax office.
SELECT clasificacion,
       CASE WHEN tiene_area_tributaria = '2' THEN 'no_office'
            WHEN tiene_area_tributaria = '1' AND personal_area_tributaria < 5 THEN 'small'
            WHEN tiene_area_tributaria = '1' AND personal_area_tributaria >= 5 THEN 'large' END
                AS band,
       count(*) AS n, avg(compliance) AS mean_compliance, median(compliance) AS median_compliance
FROM stratified_structure
WHERE band IS NOT NULL
GROUP BY ALL
