-- Revenue by category, and own revenue over revenue without debt, per place and year.
WITH by_category AS (
    SELECT ubigeo, ano,
           sum(collected) FILTER (categoria = 'RECURSOS_PROPIOS') AS monto_recursos_propios,
           sum(collected) FILTER (categoria = 'TRANSFERENCIA') AS monto_transferencias,
           sum(collected) FILTER (categoria = 'CANON') AS monto_canon,
           sum(collected) FILTER (categoria = 'DEUDA') AS monto_deuda,
           sum(collected) FILTER (categoria != 'DEUDA') AS monto_total_sin_deuda
    FROM municipal_lines
    GROUP BY ALL
), filled AS (
    SELECT ubigeo, ano, left(ubigeo, 4) AS prefijo_ubigeo,
           coalesce(COLUMNS('^monto_.*'), 0)::DECIMAL(18, 2) AS "\0"
    FROM by_category
)
SELECT *,
       monto_recursos_propios::DOUBLE / nullif(monto_total_sin_deuda, 0)::DOUBLE AS ratio_autonomia,
       monto_total_sin_deuda < 0 AS flag_denominador_negativo
FROM filled
