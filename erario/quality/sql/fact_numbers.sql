-- Every numeric cell of the six fact tables.
WITH numbers AS (
    SELECT 'fiscal_autonomy' AS table_name, ubigeo, ano, column_name, number
    FROM fiscal_autonomy
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS('^monto_|^ratio_')))
    UNION ALL SELECT 'territorial_distribution', NULL, ano, column_name, number
    FROM territorial_distribution
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS('^monto_')))
    UNION ALL SELECT 'government_level_distribution', NULL, ano, column_name, number
    FROM government_level_distribution
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS('^monto_')))
    UNION ALL SELECT 'tax_compliance', ubigeo, ano, column_name, number
    FROM tax_compliance
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS('^mon_|^brecha_|^cumplimiento_')))
    UNION ALL SELECT 'revenue_potential', ubigeo, ano, column_name, number
    FROM revenue_potential
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS('^cumplimiento_|^p75_|^potencial_')))
    UNION ALL SELECT 'municipal_structure', ubigeo, ano, column_name, number
    FROM municipal_structure UNPIVOT INCLUDE NULLS (
        number FOR column_name IN (COLUMNS('^personal_|^pct_|^cantidad_|^cumplimiento_'))
    )
)
SELECT * FROM numbers
