-- Mean compliance where canon is over half of revenue, against the rest.
WITH sides AS (
    SELECT unnest([coalesce(clasificacion, '(none)'), '(all)']) AS clasificacion, compliance,
           monto_canon::DOUBLE / monto_total_sin_deuda > 0.5 AS high
    FROM credible_compliance
    JOIN fiscal_autonomy USING (ubigeo, ano)
    WHERE monto_total_sin_deuda > 0
), gaps AS (
    SELECT clasificacion, count(*) FILTER (high) AS n_high, count(*) FILTER (NOT high) AS n_low,
           avg(compliance) FILTER (high) AS mean_high,
           avg(compliance) FILTER (NOT high) AS mean_low,
           mean_high - mean_low AS gap
    FROM sides
    GROUP BY clasificacion
)
SELECT *, coalesce(gap * (SELECT gap FROM gaps WHERE clasificacion = '(all)') < 0, false)
       AS reverses
FROM gaps
