-- The billings above 20, 50 and 100 times their place's median.
WITH billings AS (
    SELECT ubigeo, mon_emisionpredial_afecto AS amount,
           median(mon_emisionpredial_afecto::DECIMAL(24, 3)) OVER (PARTITION BY ubigeo) AS usual
    FROM tax_compliance
    WHERE mon_emisionpredial_afecto > 0
)
SELECT threshold, count(amount) AS n_rows, count(DISTINCT ubigeo) AS n_places,
       coalesce(sum(amount), 0) AS billed,
       min(amount::DOUBLE / usual) AS min_multiple, max(amount::DOUBLE / usual) AS max_multiple
FROM unnest([20, 50, 100]) AS thresholds (threshold)
LEFT JOIN billings ON amount > threshold * usual
GROUP BY threshold
