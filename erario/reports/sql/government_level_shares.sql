-- Each level's percentage of the year, rounded half to even in whole-number arithmetic.
WITH fractions AS (
    SELECT *, (amount::DECIMAL(38, 2) * 1000000)::HUGEINT AS part,
           nullif((sum(amount) OVER (PARTITION BY ano, measure) * 100)::HUGEINT, 0) AS whole
    FROM government_level_distribution UNPIVOT (amount FOR measure IN (monto_pim, monto_recaudado))
), percentages AS (
    SELECT *, abs(part) // abs(whole) AS down, 2 * (abs(part) % abs(whole)) AS rest,
           (sign(part) * sign(whole) * (down + (rest + down % 2
               > abs(whole))::INTEGER))::BIGINT * 0.01
               AS percent
    FROM fractions
)
SELECT ano, measure,
       max(percent) FILTER (nivel_gobierno_nombre = 'GOBIERNO NACIONAL')::DECIMAL(18, 2)
           AS percent_national,
       max(percent) FILTER (nivel_gobierno_nombre = 'GOBIERNOS REGIONALES')::DECIMAL(18, 2)
           AS percent_regional,
       max(percent) FILTER (nivel_gobierno_nombre = 'GOBIERNOS LOCALES')::DECIMAL(18, 2)
           AS percent_local
FROM percentages
GROUP BY ALL
