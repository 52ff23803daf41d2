WITH recent AS (
    SELECT v.*, d.systolic, d.diastolic, d.fecha_atencion AS measured_on,
           (v.fecha_atencion - d.fecha_atencion <= 180) IS TRUE AS usable
    FROM dated_cohort_visits v
    ASOF LEFT JOIN measured_days d
        ON v.codigo_anonimizado = d.codigo_anonimizado AND v.fecha_atencion >= d.fecha_atencion
)
SELECT codigo_anonimizado, id_registro_rel, fecha_atencion,
       CASE WHEN is_valid THEN pres_art_sistolica WHEN usable THEN systolic END AS systolic,
       CASE WHEN is_valid THEN pres_art_diastolica WHEN usable THEN diastolic END AS diastolic,
       CASE WHEN usable THEN measured_on END AS reading_date,
       CASE WHEN is_valid THEN 'measured' WHEN usable THEN 'carried' ELSE 'none' END AS origin
FROM recent
