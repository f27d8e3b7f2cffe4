-- The rows with a positive potential that no flag casts doubt on.
SELECT * FROM revenue_potential
WHERE potencial_no_aprovechado > 0
  AND NOT (flag_grupo_sin_referencia OR flag_cumplimiento_atipico OR flag_emision_atipica_alta)
