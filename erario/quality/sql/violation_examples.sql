-- The first ten cleaned lines that fail each check.
WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY line) AS copies, rank() OVER (
        ORDER BY ano_doc, mes_doc, ubigeo NULLS FIRST, departamento_ejecutora_nombre NULLS FIRST,
                 provincia_ejecutora_nombre NULLS FIRST, distrito_ejecutora_nombre NULLS FIRST,
                 nivel_gobierno_nombre NULLS FIRST, rubro_nombre NULLS FIRST,
                 monto_pia NULLS FIRST, monto_pim NULLS FIRST, monto_recaudado NULLS FIRST
    ) AS place
    FROM silver_revenue line
), failures AS (
    SELECT 'key_length' AS check_name, * FROM lines WHERE length(ubigeo) IS DISTINCT FROM 6
    UNION ALL SELECT 'key_format', * FROM lines
              WHERE regexp_full_match(ubigeo, '[0-9]{6}') IS NOT TRUE
    UNION ALL SELECT 'duplicate_rows', * FROM lines WHERE copies > 1
)
SELECT check_name, row_number() OVER (PARTITION BY check_name ORDER BY place)::INTEGER AS position,
       * EXCLUDE (check_name, copies, place)
FROM failures
QUALIFY position <= 10
