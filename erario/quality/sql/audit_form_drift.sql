-- The forms that carry each amount per reporting round, and changes of the main one.
WITH carriers AS (
    SELECT measure, ano_aplicacion, periodo, formulario_id, count(*) AS n_filings
    FROM typed_filings UNPIVOT (amount FOR measure IN (COLUMNS('^mon_')))
    WHERE mes_estadistica = 13 AND amount != 0
      AND ano_aplicacion IS NOT NULL AND periodo IS NOT NULL AND formulario_id IS NOT NULL
    GROUP BY ALL
), mains AS (
    SELECT measure, ano_aplicacion, periodo,
           first(formulario_id ORDER BY n_filings DESC, formulario_id) AS main,
           lag(main) OVER (PARTITION BY measure ORDER BY ano_aplicacion, periodo) AS earlier_main
    FROM carriers
    GROUP BY measure, ano_aplicacion, periodo
)
SELECT measure, ano_aplicacion, periodo, formulario_id, titulo, n_filings,
       formulario_id = main AS is_main, coalesce(is_main AND main != earlier_main, false) AS moved
FROM carriers
JOIN mains USING (measure, ano_aplicacion, periodo)
LEFT JOIN form_titles USING (ano_aplicacion, periodo, formulario_id)
