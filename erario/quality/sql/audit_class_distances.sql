-- Entity-years by the signed distance to their nearest year with a class.
WITH nearest AS (
    SELECT ano_estadistica AS ano, c.ano_aplicacion::BIGINT - ano_estadistica AS years_away
    FROM (SELECT DISTINCT sec_ejec, ano_estadistica FROM annual_filings)
    LEFT JOIN yearly_classes c USING (sec_ejec)
    QUALIFY row_number() OVER (
        PARTITION BY sec_ejec, ano_estadistica ORDER BY abs(years_away), years_away DESC
    ) = 1
)
SELECT ano, years_away, count(*) AS n_entities FROM nearest GROUP BY ALL
