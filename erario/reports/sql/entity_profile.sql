-- Autonomy and compliance of the places and years that have both.
SELECT ubigeo, ano, region AS macro_region, municipio_etiqueta, clasificacion,
       monto_total_sin_deuda,
       ratio_autonomia, cumplimiento_meta_predial, brecha_emision_recaudacion,
       flag_denominador_negativo, flag_cumplimiento_atipico
FROM regional_autonomy
JOIN tax_compliance USING (ubigeo, ano)
