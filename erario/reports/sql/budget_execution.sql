-- Collected revenue against the modified budget.
SELECT *, monto_recaudado::DOUBLE / nullif(monto_pim, 0) AS execution_ratio,
       monto_recaudado > monto_pim AS over_collected, monto_pia > monto_pim AS budget_cut
FROM (
    SELECT * FROM territorial_distribution
    UNION ALL BY NAME
    SELECT '(all)' AS macro_region, '(all)' AS nombre_departamento, *
    FROM government_level_distribution
)
