-- Rows loaded and rejected, and the control total of the loaded ones.
SELECT table_name, ano,
       count(*) FILTER (len(broken) = 0) AS rows_loaded,
       count(*) FILTER (len(broken) > 0) AS rows_rejected,
       coalesce(sum(amount) FILTER (len(broken) = 0), 0) AS control_total
FROM load_verdicts
GROUP BY ALL
