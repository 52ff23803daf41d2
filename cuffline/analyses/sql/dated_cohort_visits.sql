SELECT *
FROM rated_visit_forms
WHERE in_cohort AND codigo_anonimizado IS NOT NULL AND fecha_atencion IS NOT NULL
