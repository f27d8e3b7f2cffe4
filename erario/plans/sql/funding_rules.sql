-- The seven funding sources, their categories and their parts in the autonomy formula.
SELECT *,
       categoria = 'RECURSOS_PROPIOS' AS es_numerador_autonomia,
       categoria != 'DEUDA' AS entra_en_denominador
FROM (VALUES
    ('RECURSOS DIRECTAMENTE RECAUDADOS', 'RECURSOS_PROPIOS'),
    ('IMPUESTOS MUNICIPALES', 'RECURSOS_PROPIOS'),
    ('FONDO DE COMPENSACION MUNICIPAL', 'TRANSFERENCIA'),
    ('FONDO DE COMPENSACION REGIONAL - FONCOR', 'TRANSFERENCIA'),
    ('DONACIONES Y TRANSFERENCIAS', 'TRANSFERENCIA'),
    ('CANON Y SOBRECANON, REGALIAS, RENTA DE ADUANAS Y PARTICIPACIONES', 'CANON'),
    ('RECURSOS POR OPERACIONES OFICIALES DE CREDITO', 'DEUDA')
) AS sources (rubro_nombre, categoria)
