-- The lines that count towards a municipality's autonomy.
SELECT *, ano_doc AS ano, mes_doc AS mes, coalesce(monto_recaudado, 0) AS collected
FROM sourced_lines
WHERE nivel_gobierno_nombre = 'GOBIERNOS LOCALES' AND ubigeo IS NOT NULL
