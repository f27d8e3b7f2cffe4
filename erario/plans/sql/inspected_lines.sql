-- Every typed ledger line with the outcome of each cleaning test.
SELECT *,
       nivel_gobierno_nombre IS NOT DISTINCT FROM 'GOBIERNO NACIONAL' AS national,
       list_count([monto_pia, monto_pim, monto_recaudado]) < amounts_given AS unreadable,
       coalesce(monto_pia = 0 AND monto_pim = 0 AND monto_recaudado = 0, false) AS all_zero
FROM typed_lines
