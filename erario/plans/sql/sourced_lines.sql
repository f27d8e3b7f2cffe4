-- The cleaned lines whose funding source is known, with its rule.
SELECT l.* EXCLUDE (rubro_nombre), r.*
FROM silver_revenue l
JOIN funding_rules r ON rtrim(l.rubro_nombre, ' ') = r.rubro_nombre
