-- Every ledger line with its place code, and its amounts as money where they are numbers.
SELECT * EXCLUDE (monto_pia, monto_pim, monto_recaudado),
       departamento_ejecutora || provincia_ejecutora || distrito_ejecutora AS ubigeo,
       list_count([monto_pia, monto_pim, monto_recaudado]) AS amounts_given,
       CASE WHEN regexp_full_match(COLUMNS('^monto_.*'),
           ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(COLUMNS('^monto_.*')) AS DECIMAL(18, 2)) END AS "\0"
FROM revenue_lines
