-- Figures restated a thousand times smaller by the next reporting round that states them.
WITH stated AS (
    SELECT * FROM filed_amounts
    WHERE amount != 0
    QUALIFY standing = max(standing)
        OVER (PARTITION BY sec_ejec, ano_estadistica, measure, round_no)
), counted AS (
    SELECT *, row_number() OVER (
        PARTITION BY sec_ejec, ano_estadistica, measure ORDER BY round_no DESC
    ) AS age
    FROM stated
)
SELECT sec_ejec, ano_estadistica, measure,
       earlier.line_no AS earlier_line_no, later.line_no AS later_line_no,
       earlier.amount AS earlier_amount, later.amount AS later_amount, later.age = 1 AS is_current
FROM counted earlier
JOIN counted later USING (sec_ejec, ano_estadistica, measure)
WHERE earlier.age = later.age + 1
  AND earlier.amount >= 1000
  AND abs(earlier.amount - 1000 * later.amount::DECIMAL(24, 2)) < 10
