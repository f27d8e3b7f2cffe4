-- Fiscal autonomy with each place's macro-region, and the year as text.
SELECT a.*, nombre_departamento, coalesce(g.macro_region, '(none)') AS region,
       ano::TEXT AS year_label
FROM fiscal_autonomy a
LEFT JOIN dim_geography g USING (prefijo_ubigeo)
