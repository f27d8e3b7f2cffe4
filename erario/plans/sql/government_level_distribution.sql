-- Budget and revenue of all raw lines, per level and year.
SELECT nivel_gobierno_nombre, ano_doc AS ano,
       coalesce(sum(monto_pim), 0)::DECIMAL(18, 2) AS monto_pim,
       coalesce(sum(monto_recaudado), 0)::DECIMAL(18, 2) AS monto_recaudado
FROM typed_lines
WHERE nivel_gobierno_nombre IS NOT NULL
GROUP BY ALL
