-- Monthly and year-to-date own revenue and revenue without debt.
WITH months AS (
    SELECT ubigeo, ano, mes,
           sum(if(es_numerador_autonomia, collected, 0))::DECIMAL(18, 2) AS own_revenue,
           sum(if(entra_en_denominador, collected, 0))::DECIMAL(18, 2) AS total_without_debt
    FROM municipal_lines
    GROUP BY ALL
)
SELECT *,
       (sum(own_revenue) OVER so_far)::DECIMAL(18, 2) AS own_to_date,
       (sum(total_without_debt) OVER so_far)::DECIMAL(18, 2) AS total_to_date,
       own_to_date::DOUBLE / nullif(total_to_date, 0) AS ratio_to_date
FROM months
WINDOW so_far AS (PARTITION BY ubigeo, ano ORDER BY mes)
