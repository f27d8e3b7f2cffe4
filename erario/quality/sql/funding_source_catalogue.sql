-- The raw lines of each funding source that survive each cleaning step.
SELECT coalesce(l.rubro_nombre, '(none)') AS rubro_nombre, categoria, count(*) AS n_raw,
       count(*) FILTER (NOT national) AS n_subnational,
       count(*) FILTER (NOT (national OR unreadable)) AS n_readable,
       count(*) FILTER (NOT (national OR unreadable OR all_zero)) AS n_cleaned,
       bool_and(national OR unreadable OR all_zero) AS vanishes
FROM inspected_lines l
LEFT JOIN funding_rules r ON rtrim(l.rubro_nombre, ' ') = r.rubro_nombre
GROUP BY ALL
