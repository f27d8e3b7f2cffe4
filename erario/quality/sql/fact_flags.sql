-- Every flag of the fact tables.
SELECT 'fiscal_autonomy' AS table_name, ubigeo, ano, flag, raised
FROM fiscal_autonomy UNPIVOT (raised FOR flag IN (COLUMNS('^flag_')))
UNION ALL SELECT 'tax_compliance', ubigeo, ano, flag, raised
FROM tax_compliance UNPIVOT (raised FOR flag IN (COLUMNS('^flag_')))
UNION ALL SELECT 'revenue_potential', ubigeo, ano, flag, raised
FROM revenue_potential UNPIVOT (raised FOR flag IN (COLUMNS('^flag_')))
UNION ALL SELECT 'municipal_structure', ubigeo, ano, flag, raised
FROM municipal_structure UNPIVOT (raised FOR flag IN (COLUMNS('^flag_')))
