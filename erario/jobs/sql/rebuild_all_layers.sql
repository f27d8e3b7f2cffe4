-- Rows and control totals of the eleven tables.
WITH totals (table_name, n_rows, control_total) AS (
    SELECT 'silver_revenue', count(*), coalesce(sum(monto_recaudado), 0) FROM silver_revenue
    UNION ALL SELECT 'silver_property_tax', count(*), coalesce(sum(mon_emisionpredial_afecto), 0)
              FROM silver_property_tax
    UNION ALL SELECT 'silver_survey', count(*), coalesce(sum(p19d_t), 0)::BIGINT FROM silver_survey
    UNION ALL SELECT 'dim_geography', count(*), NULL FROM dim_geography
    UNION ALL SELECT 'dim_funding_source', count(*), NULL FROM funding_rules
    UNION ALL SELECT 'fiscal_autonomy', count(*), coalesce(sum(monto_total_sin_deuda), 0)
              FROM fiscal_autonomy
    UNION ALL SELECT 'territorial_distribution', count(*), coalesce(sum(monto_recaudado), 0)
              FROM territorial_distribution
    UNION ALL SELECT 'government_level_distribution', count(*), coalesce(sum(monto_recaudado), 0)
              FROM government_level_distribution
    UNION ALL SELECT 'tax_compliance', count(*), coalesce(sum(mon_emisionpredial_afecto), 0)
              FROM tax_compliance
    UNION ALL SELECT 'revenue_potential', count(*), NULL FROM revenue_potential
    UNION ALL SELECT 'municipal_structure', count(*), coalesce(sum(personal_total), 0)::BIGINT
              FROM municipal_structure
)
SELECT table_name, if(table_name LIKE 'silver%', 'silver', 'gold') AS layer, n_rows, control_total
FROM totals
