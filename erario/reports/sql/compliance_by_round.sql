-- Each year resolved afresh from the filings up to each of its reporting rounds.
WITH cut_offs AS (
    SELECT DISTINCT ano_estadistica, ano_aplicacion, periodo, round_no
    FROM annual_filings
    WHERE ano_aplicacion IS NOT NULL AND periodo IS NOT NULL
), known AS (
    SELECT c.ano_estadistica, c.ano_aplicacion, c.periodo, sec_ejec,
           coalesce(arg_max(nullif(mon_emisionpredial_afecto, 0), standing), 0) AS due,
           coalesce(arg_max(nullif(mon_recaudactual_ordin, 0), standing), 0)
               + coalesce(arg_max(nullif(mon_recaudactual_coac, 0), standing), 0) AS paid
    FROM cut_offs c
    JOIN annual_filings f ON f.ano_estadistica = c.ano_estadistica AND f.round_no <= c.round_no
    GROUP BY ALL
)
SELECT ano_estadistica, ano_aplicacion, periodo, count(*) AS n_entities,
       sum(due) AS billed, sum(paid) AS collected,
       collected::DOUBLE / nullif(billed, 0) AS compliance,
       count(*) FILTER (due > 0 AND paid = 0) AS n_uncollected
FROM known
GROUP BY ano_estadistica, ano_aplicacion, periodo
