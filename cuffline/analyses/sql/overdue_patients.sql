WITH people AS (
    SELECT * REPLACE (translate(codigo_anonimizado, 'abcdefghijklmnopqrstuvwxyz',
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS codigo_anonimizado)
    FROM dated_cohort_visits
), readings AS (
    SELECT codigo_anonimizado, fecha_atencion,
           avg(pres_art_sistolica) AS systolic, avg(pres_art_diastolica) AS diastolic
    FROM people
    WHERE is_valid
    GROUP BY ALL
), absent AS (
    SELECT codigo_anonimizado, max(fecha_atencion) AS last_visit,
           (DATE '2024-12-31' - last_visit)::INT AS days_absent
    FROM people
    WHERE fecha_atencion <= DATE '2024-12-31'
    GROUP BY codigo_anonimizado
    HAVING days_absent > 90 AND count(*) FILTER (upper(destino_asegurado) = 'FALLECIDO') = 0
)
SELECT absent.*, fecha_atencion AS reading_date, systolic, diastolic,
       CASE WHEN systolic >= 180 OR diastolic >= 110 THEN 'severe' ELSE 'high' END AS bp_level
FROM absent
ASOF JOIN readings d
    ON absent.codigo_anonimizado = d.codigo_anonimizado AND last_visit >= fecha_atencion
WHERE systolic >= 140 OR diastolic >= 90
