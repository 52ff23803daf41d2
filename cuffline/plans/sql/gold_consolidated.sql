SELECT * EXCLUDE (departamento, distrito, in_cohort) FROM consolidated_visit_forms WHERE in_cohort
