-- Cleaned revenue whose funding source matches no rule.
SELECT coalesce(l.rubro_nombre, '(none)') AS rubro_nombre, ano_doc AS ano,
       count(*) AS n_lines, count(DISTINCT ubigeo) AS n_places,
       coalesce(sum(monto_recaudado), 0) AS collected,
       coalesce(sum(monto_recaudado) FILTER (nivel_gobierno_nombre = 'GOBIERNOS LOCALES'), 0)
           AS local_collected
FROM silver_revenue l
ANTI JOIN funding_rules r ON rtrim(l.rubro_nombre, ' ') = r.rubro_nombre
GROUP BY ALL
