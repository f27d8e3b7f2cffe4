-- Names used by several places.
WITH labelled AS (
    SELECT *, count(DISTINCT ubigeo) OVER (PARTITION BY municipalidad_nombre, municipio_etiqueta)
           AS users
    FROM tax_compliance
    WHERE municipalidad_nombre IS NOT NULL
)
SELECT municipalidad_nombre, count(DISTINCT ubigeo) AS n_places, count(*) AS n_rows,
       count(DISTINCT municipio_etiqueta) AS n_labels, max(users) > 1 AS still_ambiguous
FROM labelled
GROUP BY ALL
HAVING n_places > 1
