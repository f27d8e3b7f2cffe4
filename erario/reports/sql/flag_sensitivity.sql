-- Yearly compliance of all rows, of the unflagged ones, and of those that also collected.
WITH marked AS (
    SELECT *, NOT (flag_cumplimiento_atipico OR flag_emision_atipica_alta) AS clean,
           clean AND NOT flag_sin_reporte_recaudacion AS reporting
    FROM tax_states
)
SELECT ano, count(*) AS n_all, sum(paid)::DOUBLE / nullif(sum(due), 0) AS compliance_all,
       count(*) FILTER (clean) AS n_clean,
       sum(paid) FILTER (clean)::DOUBLE / nullif(sum(due) FILTER (clean), 0) AS compliance_clean,
       count(*) FILTER (reporting) AS n_reporting,
       sum(paid) FILTER (reporting)::DOUBLE / nullif(sum(due) FILTER (reporting), 0)
           AS compliance_reporting
FROM marked
GROUP BY ano
