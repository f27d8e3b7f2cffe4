-- Revenue, tax and untapped tax of each place and year that has any of them.
SELECT left(ubigeo, 4) AS prefijo_ubigeo, ano, ratio_autonomia, compliance AS credible,
       monto_total_sin_deuda AS received, monto_recursos_propios AS own, monto_canon AS canon,
       due, paid, potencial_no_aprovechado AS shortfall
FROM fiscal_autonomy
FULL JOIN tax_states USING (ubigeo, ano)
LEFT JOIN credible_compliance USING (ubigeo, ano)
LEFT JOIN untapped_cases USING (ubigeo, ano)
