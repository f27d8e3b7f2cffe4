-- The annual totals in scope. A higher round_no is later, and a higher standing prevails.
SELECT f.*,
       coalesce(t.titulo ILIKE '%arbitrio%', false) AS is_fee,
       dense_rank() OVER (ORDER BY f.ano_aplicacion NULLS FIRST, f.periodo NULLS FIRST) AS round_no,
       row_number() OVER (
           ORDER BY f.ano_aplicacion NULLS FIRST, f.periodo NULLS FIRST, is_fee DESC, line_no
       ) AS standing
FROM typed_filings f
LEFT JOIN form_titles t
       ON f.ano_aplicacion IS NOT DISTINCT FROM t.ano_aplicacion
      AND f.periodo IS NOT DISTINCT FROM t.periodo
      AND f.formulario_id IS NOT DISTINCT FROM t.formulario_id
WHERE mes_estadistica = 13 AND ano_estadistica BETWEEN 2022 AND 2025 AND sec_ejec IS NOT NULL
