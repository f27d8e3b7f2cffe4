-- The worst month and funding source of each negative yearly total.
SELECT ubigeo, ano, monto_total_sin_deuda, mes, rubro_nombre,
       sum(collected)::DECIMAL(18, 2) AS month_amount,
       count(*) FILTER (collected < 0) AS n_negative_lines, min(collected) AS lowest_line
FROM municipal_lines
JOIN fiscal_autonomy USING (ubigeo, ano)
WHERE flag_denominador_negativo AND entra_en_denominador
GROUP BY ubigeo, ano, monto_total_sin_deuda, mes, rubro_nombre
QUALIFY row_number() OVER (PARTITION BY ubigeo, ano ORDER BY sum(collected), mes, rubro_nombre) = 1
