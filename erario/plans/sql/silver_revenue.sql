-- Regional and local lines with readable amounts and some movement.
SELECT ano_doc, mes_doc, ubigeo,
       departamento_ejecutora_nombre, provincia_ejecutora_nombre, distrito_ejecutora_nombre,
       nivel_gobierno_nombre, rubro_nombre, monto_pia, monto_pim, monto_recaudado
FROM inspected_lines
WHERE NOT national AND NOT unreadable AND NOT all_zero
