-- The filing behind each non-zero resolved amount.
SELECT sec_ejec, ano_estadistica, measure, amount,
       line_no, ano_aplicacion, periodo, formulario_id, is_fee,
       count(*) OVER figure AS n_candidates, count(DISTINCT amount) OVER figure AS n_values
FROM filed_amounts
WHERE amount != 0
WINDOW figure AS (PARTITION BY sec_ejec, ano_estadistica, measure)
QUALIFY standing = max(standing) OVER figure
