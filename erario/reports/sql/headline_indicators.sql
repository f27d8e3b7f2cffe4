-- The country's main indicators per year and overall.
SELECT coalesce(ano::TEXT, '(all)') AS period, coalesce(sum(received), 0) AS revenue,
       sum(own)::DOUBLE / nullif(revenue, 0) AS autonomy,
       sum(canon)::DOUBLE / nullif(revenue, 0) AS canon_share,
       count(due) AS n_filings, coalesce(sum(due), 0) AS billed,
       sum(paid)::DOUBLE / nullif(billed, 0) AS compliance, coalesce(sum(shortfall), 0) AS untapped,
       median(ratio_autonomia) AS median_autonomy, median(credible) AS median_compliance
FROM place_amounts
GROUP BY ROLLUP (ano)
HAVING count(*) > 0
