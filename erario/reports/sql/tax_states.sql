-- The tax rows with short names for their amounts, and their reporting state.
SELECT *, mon_emisionpredial_afecto AS due, mon_recaudactual_total AS paid,
       CASE WHEN due <= 0 THEN 'not_billed' WHEN paid = 0 THEN 'uncollected' ELSE 'collected' END
           AS state
FROM tax_compliance
