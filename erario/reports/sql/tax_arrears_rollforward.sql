-- Each entity's balance of unpaid tax, rolled forward from the year before.
WITH years AS (
    SELECT sec_ejec, ano_estadistica, mon_recaudanter_coac AS enforced,
           mon_emisionpredial_afecto::DECIMAL(38, 2) - mon_recaudactual_ordin - mon_recaudactual_coac
               AS new_unpaid,
           mon_recaudanter_ordi::DECIMAL(38, 2) + mon_recaudanter_coac AS arrears_collected,
           mon_saldopredial_ord::DECIMAL(38, 2) + mon_saldopredial_coac AS closing_balance
    FROM silver_property_tax
)
SELECT own.sec_ejec, own.ano_estadistica, prior.closing_balance AS opening_balance,
       own.new_unpaid, own.arrears_collected, own.closing_balance,
       own.closing_balance - opening_balance - own.new_unpaid + own.arrears_collected AS unexplained,
       if(opening_balance > 0, own.arrears_collected::DOUBLE / opening_balance::DOUBLE, NULL)
           AS recovery_rate,
       if(own.arrears_collected > 0, own.enforced::DOUBLE / own.arrears_collected::DOUBLE, NULL)
           AS enforced_share
FROM years AS own
LEFT JOIN years AS prior
    ON prior.sec_ejec = own.sec_ejec AND prior.ano_estadistica = own.ano_estadistica - 1
