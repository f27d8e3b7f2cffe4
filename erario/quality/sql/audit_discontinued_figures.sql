-- Per year, the filings that state each amount and count.
WITH numbers AS (
    SELECT ano_estadistica AS ano, COLUMNS('^mon_'),
           CASE WHEN regexp_full_match(COLUMNS('^num_.*'),
               ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND try_cast(COLUMNS('^num_.*') AS DOUBLE) % 1 = 0
                THEN try_cast(try_cast(COLUMNS('^num_.*') AS DOUBLE) AS INTEGER) END AS "\0"
    FROM typed_filings
    WHERE ano_estadistica IS NOT NULL
), years AS (
    SELECT measure, ano, count(*) AS n_filings, count(*) FILTER (figure != 0) AS n_stated
    FROM numbers UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS('^mon_|^num_')))
    GROUP BY ALL
)
SELECT *, coalesce(ano > max(ano) FILTER (n_stated > 0) OVER (PARTITION BY measure), false)
              AS discontinued
FROM years
