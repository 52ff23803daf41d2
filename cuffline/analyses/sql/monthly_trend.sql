SELECT date_trunc('month', fecha_atencion)::DATE AS month_start,
       count(*) AS visits,
       count(DISTINCT codigo_anonimizado) AS patients,
       count(*) FILTER (is_valid) AS readings,
       avg(pres_art_sistolica) FILTER (is_valid) AS mean_systolic,
       avg(pres_art_diastolica) FILTER (is_valid) AS mean_diastolic
FROM rated_visit_forms
WHERE in_cohort AND fecha_atencion IS NOT NULL
GROUP BY ALL
