-- The smallest entity of each place and year, with its gap, label and flags.
WITH places AS (
    SELECT *, mon_emisionpredial_afecto AS billed
    FROM silver_property_tax
    WHERE ubigeo IS NOT NULL
    QUALIFY sec_ejec = min(sec_ejec) OVER (PARTITION BY ubigeo, ano_estadistica)
), usual AS (
    SELECT ubigeo, median(billed::DECIMAL(24, 3)) AS billing FROM places WHERE billed > 0
    GROUP BY ALL
)
SELECT ubigeo, ano_estadistica AS ano, left(ubigeo, 4) AS prefijo_ubigeo, municipalidad_nombre,
       municipalidad_nombre || coalesce(' (' || provincia_nombre || ')', '') AS municipio_etiqueta,
       clasificacion, mon_emisionpredial_afecto, mon_recaudactual_ordin, mon_recaudactual_coac,
       (mon_recaudactual_ordin + mon_recaudactual_coac)::DECIMAL(18, 2) AS mon_recaudactual_total,
       (billed - mon_recaudactual_total)::DECIMAL(18, 2) AS brecha_emision_recaudacion,
       cumplimiento_meta_predial, flag_cumplimiento_atipico, flag_emision_sospechosa,
       coalesce(billed > 20 * usual.billing, false) AS flag_emision_atipica_alta,
       billed > 0 AND mon_recaudactual_total = 0 AS flag_sin_reporte_recaudacion
FROM places
LEFT JOIN usual USING (ubigeo)
