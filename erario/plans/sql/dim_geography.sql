-- The provinces that have a macro-region, under their commonest names.
SELECT * EXCLUDE (n_lines)
FROM province_spellings
WHERE macro_region IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY prefijo_ubigeo ORDER BY n_lines DESC, nombre_departamento, nombre_provincia
) = 1
