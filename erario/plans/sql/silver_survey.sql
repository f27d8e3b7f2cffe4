-- Every return, narrowed to the columns in use, with whole head counts or null.
WITH numbers AS (
    SELECT line_no, ano, ubigeo, departamento, provincia, distrito, tipomuni, p32, p17_8,
           COLUMNS('^p23'),
           CASE WHEN regexp_full_match(COLUMNS('^p19.*|^p32_1.*'),
                                       ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(trim(COLUMNS('^p19.*|^p32_1.*')) AS DOUBLE) END AS "\0"
    FROM survey_returns
), counts AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^p19|^p32_1')),
           CASE WHEN COLUMNS('^p19.*|^p32_1.*') % 1 = 0
                THEN try_cast(COLUMNS('^p19.*|^p32_1.*') AS INTEGER) END AS "\0"
    FROM numbers
)
SELECT line_no, ano, ubigeo, departamento, provincia, distrito, tipomuni,
       COLUMNS('^p19'), COLUMNS('^p23'), COLUMNS('^p32'), p17_8,
       (p19d_nm::BIGINT + p19d_nh) / nullif(p19d_t, 0) AS pct_personal_nombrado
FROM counts
