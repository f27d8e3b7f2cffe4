-- Own revenue over revenue without debt by level and year, with totals.
WITH lines AS (
    SELECT coalesce(nivel_gobierno_nombre, '(none)') AS level, ano_doc::TEXT AS year_label,
           if(es_numerador_autonomia, monto_recaudado, NULL) AS own,
           if(entra_en_denominador, monto_recaudado, NULL) AS without_debt
    FROM sourced_lines
)
SELECT coalesce(level, '(all)') AS nivel_gobierno_nombre, coalesce(year_label, '(all)') AS period,
       coalesce(sum(own), 0) AS own_revenue, coalesce(sum(without_debt), 0) AS total_without_debt,
       own_revenue::DOUBLE / nullif(total_without_debt, 0) AS ratio
FROM lines
GROUP BY CUBE (level, year_label)
HAVING count(*) > 0
