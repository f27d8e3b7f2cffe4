-- Billed and collected tax per year.
SELECT ano, count(*) AS n, sum(due) AS billed, sum(paid) AS collected, billed - collected AS gap,
       collected::DOUBLE / nullif(billed, 0) AS compliance
FROM tax_states
GROUP BY ano
