-- Forms whose months differ from their annual total.
WITH months AS (
    SELECT * FROM typed_filings
    WHERE mes_estadistica BETWEEN 1 AND 13
      AND sec_ejec || ano_estadistica || ano_aplicacion || periodo || formulario_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (
        PARTITION BY sec_ejec, ano_estadistica, ano_aplicacion, periodo, formulario_id,
            mes_estadistica
    )
), sums AS (
    SELECT sec_ejec, ano_estadistica, ano_aplicacion, periodo, formulario_id, measure,
           (count(*) FILTER (mes_estadistica < 13))::INTEGER AS n_months,
           sum(coalesce(amount, 0)) FILTER (mes_estadistica < 13) AS monthly_sum,
           sum(coalesce(amount, 0)) FILTER (mes_estadistica = 13) AS annual_total
    FROM months UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS('^mon_')))
    GROUP BY ALL
)
SELECT *, annual_total - monthly_sum AS difference
FROM sums
WHERE n_months > 0 AND (difference != 0 OR (annual_total IS NULL AND monthly_sum != 0))
