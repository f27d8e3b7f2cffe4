-- The resolved amounts against summing the filings, and against dropping fee forms.
WITH outcomes AS (
    SELECT ano_estadistica AS ano, measure,
           coalesce(arg_max(amount, standing) FILTER (amount != 0), 0) AS resolved,
           coalesce(sum(amount), 0) AS summed,
           coalesce(arg_max(amount, standing) FILTER (amount != 0 AND NOT is_fee), 0) AS fee_free
    FROM filed_amounts
    GROUP BY sec_ejec, ano_estadistica, measure
)
SELECT ano, measure,
       sum(resolved) AS resolved_total, sum(summed) AS summed_total,
       sum(fee_free) AS fee_free_total,
       count(*) FILTER (summed > resolved) AS n_overcounted,
       count(*) FILTER (resolved != 0 AND fee_free = 0) AS n_erased
FROM outcomes
GROUP BY ALL
