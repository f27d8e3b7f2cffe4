-- Three tables against tax_compliance, key by key.
WITH others AS (
    SELECT 'silver_property_tax' AS table_name, ano_estadistica AS ano, * FROM silver_property_tax
    UNION ALL BY NAME SELECT 'revenue_potential' AS table_name, * FROM revenue_potential
    UNION ALL BY NAME SELECT 'municipal_structure' AS table_name, * FROM municipal_structure
), compared AS (
    SELECT table_name, count(t.ubigeo) AS n_matched, count(o.ano) - count(t.ubigeo) AS n_only_here,
           count(t.ubigeo) FILTER (o.clasificacion IS DISTINCT FROM t.clasificacion)
               AS clasificacion,
           count(t.ubigeo) FILTER (
               o.cumplimiento_meta_predial IS DISTINCT FROM t.cumplimiento_meta_predial
           ) AS cumplimiento_meta_predial,
           count(t.ubigeo) FILTER (o.flag_cumplimiento_atipico != t.flag_cumplimiento_atipico)
               AS flag_cumplimiento_atipico
    FROM unnest(['silver_property_tax', 'revenue_potential', 'municipal_structure'])
        AS n (table_name)
    LEFT JOIN others o USING (table_name)
    LEFT JOIN tax_compliance t ON t.ubigeo = o.ubigeo AND t.ano = o.ano
    GROUP BY table_name
)
SELECT table_name, column_name, n_matched, n_different, n_only_here,
       (SELECT count(*) FROM tax_compliance t WHERE NOT EXISTS (
            SELECT 1 FROM others o
            WHERE o.table_name = c.table_name AND o.ubigeo = t.ubigeo AND o.ano = t.ano
       )) AS n_only_compliance
FROM compared UNPIVOT (
    n_different FOR column_name IN (clasificacion, cumplimiento_meta_predial,
        flag_cumplimiento_atipico)
) c
