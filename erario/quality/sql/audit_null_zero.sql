-- Nulls and zeros per numeric column and year.
SELECT table_name, column_name, ano, count(*) AS n_rows,
       count(*) FILTER (number IS NULL) AS n_null, count(*) FILTER (number = 0) AS n_zero
FROM fact_numbers
GROUP BY ALL
