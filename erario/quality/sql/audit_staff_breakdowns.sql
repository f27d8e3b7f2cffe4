-- Breakdowns of staff against their totals.
WITH excesses (breakdown, ano, excess) AS (
    SELECT 'by_contract', ano, p19d_nm::BIGINT + p19d_nh + p19d_cm + p19d_ch
                               + p19d_lm + p19d_lh + p19d_vm + p19d_vh - p19d_t
    FROM silver_survey
    UNION ALL SELECT 'by_job', ano,
                     p19_1_t::BIGINT + p19_2_t + p19_3_t + p19_4_t + p19_5_t + p19_6_t - p19d_t
    FROM silver_survey
    UNION ALL SELECT 'tax_staff_by_sex', ano, p32_1_m::BIGINT + p32_1_h - p32_1_t FROM silver_survey
)
SELECT breakdown, ano, count(*) AS n_returns, count(excess) AS n_checked,
       count(*) FILTER (excess < 0) AS n_short, count(*) FILTER (excess > 0) AS n_over,
       max(abs(excess)) AS largest_difference
FROM excesses
GROUP BY ALL
