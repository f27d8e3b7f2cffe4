-- The places that collected more than they billed, by what accounts for it.
SELECT ano,
       CASE WHEN due <= 0 THEN 'not_billed'
            WHEN flag_emision_sospechosa THEN 'token_billing'
            WHEN mon_recaudactual_ordin <= due THEN 'enforced_collection'
            ELSE 'ordinary_collection' END AS cause,
       count(*) AS n, count(*) FILTER (flag_cumplimiento_atipico) AS n_flagged,
       sum(paid) - sum(due) AS excess
FROM tax_states
WHERE paid > due
GROUP BY ALL
