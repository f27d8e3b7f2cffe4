-- The first title of each form in each reporting round.
SELECT ano_aplicacion, periodo, formulario_id, titulo
FROM tax_forms
QUALIFY row_number() OVER (PARTITION BY ano_aplicacion, periodo, formulario_id ORDER BY line_no) = 1
