WITH days AS (
    SELECT DISTINCT ON (codigo_anonimizado, fecha_atencion) *
    FROM dated_cohort_visits
    WHERE is_valid
    ORDER BY pres_art_sistolica DESC, pres_art_diastolica DESC
), latest AS (
    SELECT codigo_anonimizado,
           fecha_atencion AS last_date,
           pres_art_sistolica AS last_systolic,
           pres_art_diastolica AS last_diastolic,
           lag(fecha_atencion) OVER patient AS previous_date,
           lag(pres_art_sistolica) OVER patient AS previous_systolic,
           lag(pres_art_diastolica) OVER patient AS previous_diastolic
    FROM days
    WINDOW patient AS (PARTITION BY codigo_anonimizado ORDER BY fecha_atencion)
    QUALIFY lead(fecha_atencion) OVER patient IS NULL
)
SELECT *, ((last_systolic >= 140 OR last_diastolic >= 90)
           AND (previous_systolic >= 140 OR previous_diastolic >= 90)) IS TRUE AS sustained_high
FROM latest
