-- What the stream must end with: the resolved figures without names and classes.
SELECT sec_ejec, ano_estadistica, ubigeo, COLUMNS('^mon_'), cumplimiento_meta_predial,
       COLUMNS('^flag_')
FROM silver_property_tax
