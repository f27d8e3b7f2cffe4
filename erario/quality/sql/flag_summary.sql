-- Flagged rows per flag and year.
SELECT table_name, flag, ano, count(*) AS n_rows, count(*) FILTER (raised) AS n_flagged,
       avg(raised::INTEGER) AS share
FROM fact_flags
GROUP BY ALL
