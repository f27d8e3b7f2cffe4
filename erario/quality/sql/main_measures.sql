-- The seven main figures of each place and year.
SELECT measure, ubigeo, ano, amount
FROM fiscal_autonomy UNPIVOT (
    amount FOR measure IN (monto_recursos_propios, monto_transferencias, monto_canon, monto_deuda)
)
UNION ALL SELECT measure, ubigeo, ano, amount
FROM tax_compliance
UNPIVOT (amount FOR measure IN (mon_emisionpredial_afecto, mon_recaudactual_total))
UNION ALL SELECT 'personal_total', ubigeo, ano, personal_total
FROM municipal_structure WHERE personal_total IS NOT NULL
