-- Untapped tax per class and year under three benchmarks.
WITH benchmarks AS (
    SELECT clasificacion, ano, unnest([50, 75, 90]) AS percentile,
           unnest(quantile_cont(compliance, [0.5, 0.75, 0.9])) AS benchmark
    FROM credible_compliance
    GROUP BY clasificacion, ano
), gaps AS (
    SELECT *, (benchmark * mon_emisionpredial_afecto - mon_recaudactual_total)
                  ::DECIMAL(28, 6)::DECIMAL(18, 2) AS gap,
           gap > 0 AND benchmark != 0 AND NOT flag_emision_atipica_alta AS counted
    FROM credible_compliance
    JOIN benchmarks USING (clasificacion, ano)
)
SELECT clasificacion, ano, percentile, benchmark, count(*) FILTER (counted) AS n_below,
       coalesce(sum(gap) FILTER (counted), 0) AS potential
FROM gaps
GROUP BY ALL
