-- Groups of identical cleaned lines, by what told them apart in the raw ledger.
WITH repeated AS (
    SELECT ano_doc AS ano, count(*) AS copies, sum(monto_recaudado) - monto_recaudado AS surplus,
           CASE WHEN count(DISTINCT [sec_ejec]) > 1 THEN 'other_entity'
                WHEN count(DISTINCT [especifica]) > 1 THEN 'other_concept'
                ELSE 'resent' END AS cause
    FROM inspected_lines
    WHERE NOT (national OR unreadable OR all_zero)
    GROUP BY ano_doc, mes_doc, ubigeo, departamento_ejecutora_nombre, provincia_ejecutora_nombre,
             distrito_ejecutora_nombre, nivel_gobierno_nombre, rubro_nombre,
             monto_pia, monto_pim, monto_recaudado
    HAVING copies > 1
)
SELECT ano, cause, count(*) AS n_groups, sum(copies)::BIGINT AS n_lines,
       coalesce(sum(surplus), 0) AS collected_at_stake
FROM repeated
GROUP BY ALL
