-- The years in which each place billed exactly nothing.
SELECT ubigeo, count(*)::INTEGER AS n_years, count(*) FILTER (due = 0)::INTEGER AS n_zero_years,
       min(ano) FILTER (due = 0) AS first_zero_year, max(ano) FILTER (due = 0) AS last_zero_year,
       n_zero_years = 4 AS always_zero
FROM tax_states
GROUP BY ubigeo
HAVING n_zero_years > 0
