-- The ten largest absolute values of each main figure.
SELECT measure,
       row_number() OVER (PARTITION BY measure ORDER BY abs(amount) DESC, ubigeo, ano)::INTEGER
           AS position,
       ubigeo, ano, amount
FROM main_measures
QUALIFY position <= 10
