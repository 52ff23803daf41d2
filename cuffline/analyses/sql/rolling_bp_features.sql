SELECT d.codigo_anonimizado, d.fecha_atencion,
       count(v.fecha_atencion) AS prior_visits,
       count(*) FILTER (is_valid) AS prior_readings,
       avg(pres_art_sistolica) FILTER (is_valid) AS mean_systolic,
       max(pres_art_sistolica) FILTER (is_valid) AS max_systolic,
       stddev_samp(pres_art_sistolica) FILTER (is_valid) AS sd_systolic
FROM (SELECT DISTINCT codigo_anonimizado, fecha_atencion FROM dated_cohort_visits) d
LEFT JOIN dated_cohort_visits v
    ON d.codigo_anonimizado = v.codigo_anonimizado
   AND d.fecha_atencion - v.fecha_atencion BETWEEN 1 AND 180
GROUP BY ALL
