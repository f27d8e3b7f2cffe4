-- The share of each kind of revenue that goes to the places above its ninth decile.
WITH amounts AS (
    SELECT *, quantile_cont(amount::DOUBLE, 0.9) OVER (PARTITION BY ano, measure) AS threshold
    FROM fiscal_autonomy UNPIVOT (amount FOR measure IN (
        monto_recursos_propios, monto_transferencias, monto_canon, monto_deuda
    ))
    WHERE amount > 0
)
SELECT ano, measure, threshold, count(*) AS n_places, count(*) FILTER (amount > threshold) AS n_top,
       sum(amount) AS received,
       coalesce(sum(amount) FILTER (amount > threshold), 0)::DOUBLE / received AS top_share
FROM amounts
GROUP BY ano, measure, threshold
