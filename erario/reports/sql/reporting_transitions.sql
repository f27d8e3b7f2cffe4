-- Places by their reporting states in two successive years.
WITH steps AS (
    SELECT ubigeo, unnest([2023, 2024, 2025]) AS ano FROM (SELECT DISTINCT ubigeo FROM tax_states)
)
SELECT steps.ano,
       coalesce(earlier.state, 'absent') AS status_before,
       coalesce(later.state, 'absent') AS status,
       count(*) AS n_places,
       coalesce(sum(earlier.paid), 0) AS collected_before, coalesce(sum(later.paid), 0) AS collected
FROM steps
LEFT JOIN tax_states earlier ON earlier.ubigeo = steps.ubigeo AND earlier.ano = steps.ano - 1
LEFT JOIN tax_states later ON later.ubigeo = steps.ubigeo AND later.ano = steps.ano
GROUP BY ALL
