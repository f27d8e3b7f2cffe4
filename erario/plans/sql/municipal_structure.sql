-- The first return of each place and year, beside the tax and revenue figures of that year.
WITH first_returns AS (
    SELECT *,
           [p23_1, p23_2, p23_3, p23_5, p23_6, p23_7, p23_8, p23_9, p23_10, p23_11, p23_12, p23_13,
            ltrim(p23_14, ' '), p23_15, p23_16] AS instruments
    FROM silver_survey
    WHERE ubigeo IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY ubigeo, ano)
)
SELECT ubigeo, ano, left(ubigeo, 4) AS prefijo_ubigeo, tipomuni, p32 AS tiene_area_tributaria,
       p32_1_t AS personal_area_tributaria, p19d_t AS personal_total,
       p32_1_t / nullif(p19d_t, 0) AS pct_personal_tributario,
       pct_personal_nombrado, p17_8 AS tiene_catastro_digital,
       len(list_filter(instruments, lambda answer: rtrim(answer, ' ') = '1'))::INTEGER
           AS cantidad_instrumentos_gestion,
       t.prefijo_ubigeo IS NOT NULL AS tiene_dato_predial, clasificacion, cumplimiento_meta_predial,
       if(monto_total_sin_deuda > 0, monto_canon::DOUBLE / monto_total_sin_deuda, NULL)
           AS pct_canon,
       coalesce(t.flag_cumplimiento_atipico, false) AS flag_cumplimiento_atipico,
       coalesce(p32_1_t > p19d_t, false) AS flag_personal_inconsistente
FROM first_returns
LEFT JOIN tax_compliance t USING (ubigeo, ano)
LEFT JOIN fiscal_autonomy USING (ubigeo, ano)
