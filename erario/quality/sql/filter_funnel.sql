-- Rows into and out of each cleaning step.
WITH remaining (job, step_no, step, rows_out) AS (
    SELECT 'revenue', 0, NULL, count(*) FROM inspected_lines
    UNION ALL SELECT 'revenue', 1, 'not_national', count(*) FROM inspected_lines WHERE NOT national
    UNION ALL SELECT 'revenue', 2, 'readable_amounts', count(*) FROM inspected_lines
              WHERE NOT national AND NOT unreadable
    UNION ALL SELECT 'revenue', 3, 'not_all_zero', count(*) FROM silver_revenue
    UNION ALL SELECT 'property_tax', 0, NULL, count(*) FROM tax_filings
    UNION ALL SELECT 'property_tax', 1, 'annual_total', count(*) FROM tax_filings
              WHERE mes_estadistica = 13
    UNION ALL SELECT 'property_tax', 2, 'year_in_scope', count(*) FROM tax_filings
              WHERE mes_estadistica = 13 AND ano_estadistica BETWEEN 2022 AND 2025
    UNION ALL SELECT 'property_tax', 3, 'has_entity', count(*) FROM annual_filings
    UNION ALL SELECT 'property_tax', 4, 'resolved', count(*) FROM silver_property_tax
)
SELECT job, step_no, step, lag(rows_out) OVER (PARTITION BY job ORDER BY step_no) AS rows_in,
       rows_out
FROM remaining
QUALIFY step_no > 0
