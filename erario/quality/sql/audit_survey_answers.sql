-- The kinds of answer to each yes/no question.
WITH answers AS (
    SELECT ano, coalesce(tipomuni, '(none)') AS tipomuni, question,
           written != trim(written, ' ') AS padded,
           CASE coalesce(trim(written, ' '), '')
               WHEN '' THEN 'blank'
               WHEN if(question = 'p17_8', '8', '1') THEN 'yes'
               WHEN if(question = 'p17_8', '0', '2') THEN 'no'
               ELSE 'other' END AS kind
    FROM survey_returns
    UNPIVOT INCLUDE NULLS (written FOR question IN (COLUMNS('^(p23_\d+|p32|p17_8)$')))
)
SELECT ano, tipomuni, question,
       count(*) FILTER (kind = 'yes') AS n_yes, count(*) FILTER (kind = 'no') AS n_no,
       count(*) FILTER (kind = 'blank') AS n_blank, count(*) FILTER (kind = 'other') AS n_other,
       count(*) FILTER (padded AND kind IN ('yes', 'no')) AS n_padded
FROM answers
GROUP BY ALL
