-- Analytical rows loaded and rejected, their control total, and those in unknown provinces.
WITH every_row AS (
    SELECT 'dim_geography' AS table_name, * FROM dim_geography
    UNION ALL BY NAME SELECT 'dim_funding_source' AS table_name, * FROM funding_rules
    UNION ALL BY NAME SELECT 'fiscal_autonomy' AS table_name, monto_total_sin_deuda AS amount, *
                      FROM fiscal_autonomy
    UNION ALL BY NAME SELECT 'territorial_distribution' AS table_name, monto_recaudado AS amount, *
                      FROM territorial_distribution
    UNION ALL BY NAME SELECT 'government_level_distribution' AS table_name,
                             monto_recaudado AS amount, *
                      FROM government_level_distribution
    UNION ALL BY NAME SELECT 'tax_compliance' AS table_name, mon_emisionpredial_afecto AS amount, *
                      FROM tax_compliance
    UNION ALL BY NAME SELECT 'revenue_potential' AS table_name, potencial_no_aprovechado AS amount, *
                      FROM revenue_potential
    UNION ALL BY NAME SELECT 'municipal_structure' AS table_name, personal_total AS amount, *
                      FROM municipal_structure
), judged AS (
    SELECT table_name, coalesce(ano::VARCHAR, '(all)') AS period, prefijo_ubigeo, amount,
           (   (table_name = 'municipal_structure' AND tipomuni IS NULL)
            OR length(ubigeo) > 6 OR length(prefijo_ubigeo) > 4
            OR length(nombre_departamento) > 50 OR length(nombre_provincia) > 50
            OR length(macro_region) > if(table_name = 'territorial_distribution', 30, 20)
            OR length(nivel_gobierno_nombre) > 30 OR length(categoria) > 30
            OR length(rubro_nombre) > 100 OR length(municipalidad_nombre) > 120
            OR length(municipio_etiqueta) > 180 OR length(clasificacion) > 1
            OR length(tipomuni) > 2 OR length(tiene_area_tributaria) > 2
            OR length(tiene_catastro_digital) > 2) IS NOT TRUE AS loads
    FROM every_row
), known AS (
    SELECT prefijo_ubigeo, true AS is_known FROM judged WHERE table_name = 'dim_geography' AND loads
)
SELECT table_name, period,
       count(*) FILTER (loads) AS rows_loaded,
       count(*) FILTER (NOT loads) AS rows_rejected,
       if(period = '(all)', NULL, coalesce(sum(amount) FILTER (loads), 0)) AS control_total,
       count(prefijo_ubigeo) FILTER (loads AND is_known IS NULL) AS n_orphans
FROM judged
LEFT JOIN known USING (prefijo_ubigeo)
GROUP BY table_name, period
