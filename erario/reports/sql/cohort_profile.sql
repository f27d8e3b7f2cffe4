-- Offices, staff, instruments and software by how well tax is collected.
SELECT CASE WHEN NOT tiene_dato_predial THEN 'no_filing'
            WHEN cumplimiento_meta_predial IS NULL THEN 'not_billed'
            WHEN cumplimiento_meta_predial <= 0 THEN 'uncollected'
            WHEN cumplimiento_meta_predial < 0.5 THEN 'low'
            ELSE 'acceptable' END AS cohort,
       count(*) AS n,
       count(*) FILTER (tiene_area_tributaria = '1') / count(*) AS share_with_office,
       count(*) FILTER (tiene_catastro_digital = '8') / count(*) AS share_with_cadastre,
       avg(personal_area_tributaria) AS mean_tax_staff,
       median(personal_area_tributaria::DOUBLE) AS median_tax_staff,
       avg(cantidad_instrumentos_gestion) AS mean_instruments
FROM municipal_structure
WHERE NOT flag_cumplimiento_atipico
GROUP BY ALL
