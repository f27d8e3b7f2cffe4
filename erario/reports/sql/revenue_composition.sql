-- The four components of municipal revenue by macro-region.
WITH parts AS (
    SELECT region AS macro_region, coalesce(year_label, '(all)') AS period, component,
           sum(part) AS amount
    FROM regional_autonomy UNPIVOT (part FOR component IN (
        monto_recursos_propios AS own, monto_transferencias AS transfers,
        monto_canon AS canon, monto_deuda AS debt
    ))
    GROUP BY region, component, ROLLUP (year_label)
)
SELECT *,
       amount::DOUBLE / nullif(sum(amount) OVER whole, 0) AS share_with_debt,
       if(component = 'debt', NULL, amount)::DOUBLE
           / nullif(sum(amount) FILTER (component != 'debt') OVER whole, 0) AS share_without_debt
FROM parts
WINDOW whole AS (PARTITION BY macro_region, period)
