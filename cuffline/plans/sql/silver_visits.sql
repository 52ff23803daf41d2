SELECT * EXCLUDE (departamento, provincia, distrito, fecha_corte, in_cohort)
FROM typed_visit_forms
WHERE in_cohort
