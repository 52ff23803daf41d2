SELECT id_registro_rel, codigo_anonimizado, fecha_atencion, pres_art_sistolica, pres_art_diastolica,
       CASE WHEN 0 IN (pres_art_sistolica, pres_art_diastolica) THEN 'missing'
            WHEN is_valid THEN 'valid' ELSE 'out_of_range' END AS status
FROM rated_visit_forms
WHERE in_cohort
