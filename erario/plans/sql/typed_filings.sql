-- Every tax filing with its amounts as money where they are numbers.
SELECT COLUMNS(lambda name: NOT starts_with(name, 'mon_')),
       CASE WHEN regexp_full_match(COLUMNS('^mon_.*'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(COLUMNS('^mon_.*')) AS DECIMAL(18, 2)) END AS "\0"
FROM tax_filings
