-- Autonomy under the proposed funding rules, beside that under the original ones.
WITH changed AS (
    SELECT * FROM funding_rules
    UNION ALL VALUES ('Impuestos municipales', 'RECURSOS_PROPIOS', true, true),
                     ('FONDO DE CAMINOS Y MUELLES', 'TRANSFERENCIA', false, false),
                     ('FONDO DE COMPENSACIÓN MUNICIPAL', 'TRANSFERENCIA', false, true)
), summed AS (
    SELECT ubigeo, ano_doc AS ano,
           sum(monto_recaudado) FILTER (es_numerador_autonomia) AS monto_recursos_propios,
           sum(monto_recaudado) FILTER (categoria = 'TRANSFERENCIA') AS monto_transferencias,
           sum(monto_recaudado) FILTER (categoria = 'CANON') AS monto_canon,
           sum(monto_recaudado) FILTER (categoria = 'DEUDA') AS monto_deuda,
           sum(monto_recaudado) FILTER (entra_en_denominador) AS monto_total_sin_deuda
    FROM silver_revenue AS line
    JOIN changed ON changed.rubro_nombre = rtrim(line.rubro_nombre, ' ')
    WHERE nivel_gobierno_nombre = 'GOBIERNOS LOCALES' AND ubigeo IS NOT NULL
    GROUP BY ALL
), rebuilt AS (
    SELECT ubigeo, ano, coalesce(COLUMNS('^monto_.*'), 0)::DECIMAL(18, 2) AS "\0" FROM summed
), same AS (
    SELECT * FROM rebuilt INTERSECT SELECT ubigeo, ano, COLUMNS('^monto_.*') FROM fiscal_autonomy
)
SELECT rebuilt.*,
       rebuilt.monto_recursos_propios::DOUBLE / nullif(rebuilt.monto_total_sin_deuda, 0)::DOUBLE
           AS ratio_autonomia,
       rebuilt.monto_total_sin_deuda < 0 AS flag_denominador_negativo,
       original.ratio_autonomia AS ratio_before,
       CASE WHEN original.ano IS NULL THEN 'inserted'
            WHEN same.ano IS NULL THEN 'updated' ELSE 'unchanged' END AS outcome
FROM rebuilt
LEFT JOIN fiscal_autonomy AS original USING (ubigeo, ano)
LEFT JOIN same USING (ubigeo, ano)
