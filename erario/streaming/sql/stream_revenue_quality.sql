-- Lines and defects per ledger month.
SELECT ano_doc, mes_doc, count(*) AS n_lines,
       count(*) FILTER (regexp_full_match(ubigeo, '[0-9]{6}') IS NOT TRUE) AS n_bad_code,
       count(*) FILTER (unreadable) AS n_unreadable,
       count(*) FILTER (all_zero) AS n_all_zero,
       count(*) FILTER (monto_recaudado < 0) AS n_negative,
       count(*) FILTER (categoria IS NULL) AS n_unknown_source
FROM inspected_lines l
LEFT JOIN funding_rules r ON rtrim(l.rubro_nombre, ' ') = r.rubro_nombre
GROUP BY ALL
