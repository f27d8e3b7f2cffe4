-- The funding rules with the number of cleaned lines that each covers.
SELECT *, (SELECT count(*) FROM sourced_lines l WHERE l.rubro_nombre = r.rubro_nombre) AS n_lines
FROM funding_rules r
