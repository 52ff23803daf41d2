SELECT date_trunc('week', fecha_atencion)::DATE AS week_start, codigo_serv_prestacional,
       count(*) AS visits,
       count(*) FILTER (dias_hosp > 0) AS admissions,
       count(*) FILTER (is_valid) AS readings,
       avg(pres_art_sistolica) FILTER (is_valid) AS mean_systolic
FROM rated_visit_forms
WHERE in_cohort AND fecha_atencion IS NOT NULL
GROUP BY ALL
