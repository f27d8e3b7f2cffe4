-- Declared property-tax collection beside the ledger's municipal taxes of the year and the last.
WITH taxes AS (
    SELECT ubigeo, ano_doc, coalesce(sum(monto_recaudado), 0) AS amount
    FROM silver_revenue
    WHERE nivel_gobierno_nombre = 'GOBIERNOS LOCALES'
      AND rtrim(rubro_nombre, ' ') = 'IMPUESTOS MUNICIPALES'
    GROUP BY ALL
), arrears AS (
    SELECT ubigeo, ano_estadistica AS ano,
           arg_min(mon_recaudanter_ordi::DECIMAL(38, 2) + mon_recaudanter_coac, sec_ejec) AS recovered
    FROM silver_property_tax
    GROUP BY ALL
)
SELECT tax.ubigeo, tax.ano, flag_sin_reporte_recaudacion,
       recovered + mon_recaudactual_total AS declared,
       own.amount AS ledger_taxes, prior.amount AS ledger_taxes_before,
       if(own.amount > 0, declared::DOUBLE / own.amount::DOUBLE, NULL) AS declared_share,
       if(prior.amount > 0, own.amount::DOUBLE / prior.amount::DOUBLE, NULL) AS ledger_trend,
       coalesce(declared > own.amount, false) AS exceeds_ledger
FROM tax_compliance AS tax
JOIN arrears USING (ubigeo, ano)
LEFT JOIN taxes AS own ON own.ubigeo = tax.ubigeo AND own.ano_doc = tax.ano
LEFT JOIN taxes AS prior ON prior.ubigeo = tax.ubigeo AND prior.ano_doc = tax.ano - 1
