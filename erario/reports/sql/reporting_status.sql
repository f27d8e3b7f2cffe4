-- Places per reporting state, by year and class.
SELECT ano, coalesce(class, '(all)') AS clasificacion, count(*) AS n,
       count(*) FILTER (state = 'not_billed') AS n_not_billed,
       count(*) FILTER (state = 'uncollected') AS n_uncollected,
       count(*) FILTER (state = 'collected') AS n_collected,
       n_not_billed / n AS share_not_billed,
       n_uncollected / nullif(n_uncollected + n_collected, 0) AS share_uncollected
FROM (SELECT ano, coalesce(clasificacion, '(none)') AS class, state FROM tax_states)
GROUP BY ano, ROLLUP (class)
