SELECT grupo_edad, sexo, count(*) AS visits, count(DISTINCT codigo_anonimizado) AS patients
FROM rated_visit_forms
WHERE in_cohort
GROUP BY ALL
