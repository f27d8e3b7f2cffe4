-- The ten places with the largest untapped tax over all years.
SELECT row_number() OVER (ORDER BY sum(potencial_no_aprovechado) DESC, ubigeo)::INTEGER AS position,
       ubigeo, last(municipio_etiqueta ORDER BY ano) AS municipio_etiqueta,
       count(*)::INTEGER AS n_years, sum(potencial_no_aprovechado) AS potential
FROM untapped_cases
GROUP BY ubigeo
QUALIFY position <= 10
