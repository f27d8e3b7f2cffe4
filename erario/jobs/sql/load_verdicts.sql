-- Every cleaned row with its control amount and the list of warehouse rules that it breaks.
WITH long_answers AS (
    SELECT line_no, list('width:' || question) AS broken
    FROM silver_survey UNPIVOT (answer FOR question IN (COLUMNS('^p23')))
    WHERE length(answer) > 100
    GROUP BY line_no
), tested AS (
    SELECT 'silver_revenue' AS table_name, ano_doc AS ano, ubigeo, monto_recaudado AS amount, [
        if(ubigeo IS NULL, 'not_null:ubigeo', NULL),
        if(monto_pia IS NULL, 'not_null:monto_pia', NULL),
        if(monto_pim IS NULL, 'not_null:monto_pim', NULL),
        if(monto_recaudado IS NULL, 'not_null:monto_recaudado', NULL),
        if(length(ubigeo) > 6, 'width:ubigeo', NULL),
        if(length(departamento_ejecutora_nombre) > 50, 'width:departamento_ejecutora_nombre', NULL),
        if(length(provincia_ejecutora_nombre) > 50, 'width:provincia_ejecutora_nombre', NULL),
        if(length(distrito_ejecutora_nombre) > 50, 'width:distrito_ejecutora_nombre', NULL),
        if(length(nivel_gobierno_nombre) > 30, 'width:nivel_gobierno_nombre', NULL),
        if(length(rubro_nombre) > 100, 'width:rubro_nombre', NULL)
    ] AS broken
    FROM silver_revenue
    UNION ALL
    SELECT 'silver_property_tax', ano_estadistica, ubigeo, mon_emisionpredial_afecto, [
        if(ubigeo IS NULL, 'not_null:ubigeo', NULL),
        if(length(ubigeo) > 6, 'width:ubigeo', NULL),
        if(length(sec_ejec) > 6, 'width:sec_ejec', NULL),
        if(length(departamento_nombre) > 50, 'width:departamento_nombre', NULL),
        if(length(provincia_nombre) > 50, 'width:provincia_nombre', NULL),
        if(length(distrito_nombre) > 50, 'width:distrito_nombre', NULL),
        if(length(municipalidad_nombre) > 120, 'width:municipalidad_nombre', NULL),
        if(length(clasificacion) > 1, 'width:clasificacion', NULL)
    ]
    FROM silver_property_tax
    UNION ALL
    SELECT 'silver_survey', ano, ubigeo, p19d_t, list_concat(long_answers.broken, [
        if(ubigeo IS NULL, 'not_null:ubigeo', NULL),
        if(ubigeo IS NOT NULL AND line_no > min(line_no) OVER place_year, 'key:ubigeo', NULL),
        if(length(ubigeo) > 6, 'width:ubigeo', NULL),
        if(length(departamento) > 30, 'width:departamento', NULL),
        if(length(provincia) > 50, 'width:provincia', NULL),
        if(length(distrito) > 60, 'width:distrito', NULL),
        if(length(tipomuni) > 2, 'width:tipomuni', NULL),
        if(length(p32) > 2, 'width:p32', NULL),
        if(length(p17_8) > 2, 'width:p17_8', NULL)
    ])
    FROM silver_survey
    LEFT JOIN long_answers USING (line_no)
    WINDOW place_year AS (PARTITION BY ubigeo, ano)
)
SELECT * REPLACE (list_distinct(broken) AS broken) FROM tested
