-- Values outside their plausible range.
WITH ranges (table_name, column_name, low, high, flag) AS (VALUES
    ('fiscal_autonomy', 'ratio_autonomia', 0, 1, 'flag_denominador_negativo'),
    ('fiscal_autonomy', 'monto_deuda', 0, NULL, NULL),
    ('tax_compliance', 'cumplimiento_meta_predial', 0, 1, 'flag_cumplimiento_atipico'),
    ('tax_compliance', 'brecha_emision_recaudacion', 0, NULL, NULL),
    ('revenue_potential', 'p75_cumplimiento_grupo', 0, 1, NULL),
    ('municipal_structure', 'pct_personal_tributario', 0, 1, 'flag_personal_inconsistente'),
    ('municipal_structure', 'pct_personal_nombrado', 0, 1, NULL),
    ('municipal_structure', 'pct_canon', 0, 1, NULL),
    ('municipal_structure', 'cantidad_instrumentos_gestion', 0, 15, NULL)
)
SELECT table_name, column_name, count(number) AS n_values,
       count(*) FILTER (number < low) AS n_below, count(*) FILTER (number > high) AS n_above,
       count(*) FILTER ((number < low OR number > high) AND raised IS NOT TRUE) AS n_unflagged,
       min(number) AS min_value, max(number) AS max_value
FROM ranges
LEFT JOIN fact_numbers USING (table_name, column_name)
LEFT JOIN fact_flags USING (table_name, ubigeo, ano, flag)
GROUP BY ALL
