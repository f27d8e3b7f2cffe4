-- One row per annual filing and amount, null amounts included.
SELECT * FROM annual_filings UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS('^mon_')))
