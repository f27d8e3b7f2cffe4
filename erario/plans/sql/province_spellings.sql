-- Each pair of names found with a province prefix, and the prefix's macro-region if it has one.
SELECT left(ubigeo, 4) AS prefijo_ubigeo,
       departamento_ejecutora_nombre AS nombre_departamento,
       provincia_ejecutora_nombre AS nombre_provincia,
       CASE WHEN left(ubigeo, 4) IN ('1501', '0701') THEN 'Lima Metropolitana'
            WHEN regexp_matches(ubigeo, '^15') THEN 'Lima Provincias'
            WHEN regexp_matches(ubigeo, '^(02|06|13|14|20|24)') THEN 'Norte'
            WHEN regexp_matches(ubigeo, '^(09|10|11|12|19)') THEN 'Centro'
            WHEN regexp_matches(ubigeo, '^(03|04|05|08|18|21|23)') THEN 'Sur'
            WHEN regexp_matches(ubigeo, '^(01|16|17|22|25)') THEN 'Oriente' END AS macro_region,
       count(*) AS n_lines
FROM silver_revenue
WHERE ubigeo || departamento_ejecutora_nombre || provincia_ejecutora_nombre IS NOT NULL
GROUP BY ALL
