-- The structure rows with a credible compliance, under their class and again under (all).
SELECT * EXCLUDE (clasificacion), cumplimiento_meta_predial AS compliance,
       unnest([coalesce(clasificacion, '(none)'), '(all)']) AS clasificacion
FROM municipal_structure
WHERE cumplimiento_meta_predial IS NOT NULL AND NOT flag_cumplimiento_atipico
