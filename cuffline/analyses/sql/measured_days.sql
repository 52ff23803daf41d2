SELECT codigo_anonimizado, fecha_atencion,
       avg(pres_art_sistolica) AS systolic,
       avg(pres_art_diastolica) AS diastolic
FROM dated_cohort_visits
WHERE is_valid
GROUP BY ALL
