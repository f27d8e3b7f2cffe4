-- Entities with the smallest entity that they can reach through shared places.
WITH RECURSIVE uses AS (
    SELECT DISTINCT sec_ejec, ubigeo FROM tax_filings WHERE sec_ejec || ubigeo IS NOT NULL
), reach (sec_ejec, reached) AS (
    SELECT sec_ejec, sec_ejec FROM uses
    UNION
    SELECT reach.sec_ejec, neighbour.sec_ejec
    FROM reach
    JOIN uses own ON own.sec_ejec = reached
    JOIN uses neighbour ON neighbour.ubigeo = own.ubigeo
)
SELECT reach.sec_ejec, min(reached) AS group_id,
       count(DISTINCT reached) AS n_entities, count(DISTINCT ubigeo) AS n_places
FROM reach
JOIN uses ON uses.sec_ejec = reached
GROUP BY ALL
