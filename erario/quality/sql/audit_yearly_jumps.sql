-- Positive figures over ten times larger or smaller than the year before.
SELECT measure, ubigeo, later.ano, earlier.amount AS previous_value, later.amount AS current_value,
       later.amount::DOUBLE / earlier.amount AS factor,
       (later.amount - earlier.amount)::DECIMAL(18, 2) AS difference
FROM main_measures earlier
JOIN main_measures later USING (measure, ubigeo)
WHERE later.ano = earlier.ano + 1
  AND least(earlier.amount, later.amount) > 0
  AND greatest(earlier.amount, later.amount)
      > 10 * least(earlier.amount, later.amount)::DECIMAL(24, 2)
