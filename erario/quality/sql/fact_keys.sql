-- The keys of the three fact tables per municipality and year.
SELECT 'fiscal_autonomy' AS table_name, ubigeo, ano FROM fiscal_autonomy
UNION ALL SELECT 'tax_compliance', ubigeo, ano FROM tax_compliance
UNION ALL SELECT 'municipal_structure', ubigeo, ano FROM municipal_structure
