-- The tax rows whose compliance is defined and not an outlier.
SELECT *, cumplimiento_meta_predial AS compliance
FROM tax_compliance
WHERE cumplimiento_meta_predial IS NOT NULL AND NOT flag_cumplimiento_atipico
