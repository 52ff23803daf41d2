-- The second run sees every row of the first, so it has all of the first run's keys.
WITH earlier AS (SELECT * EXCLUDE (run) FROM patient_days_by_run WHERE run = 1)
SELECT later.*,
       CASE WHEN earlier.fecha_atencion IS NULL THEN 'inserted'
            WHEN earlier IS DISTINCT FROM later THEN 'updated'
            ELSE 'unchanged' END AS last_action
FROM patient_day_history later
LEFT JOIN earlier ON earlier.codigo_anonimizado = later.codigo_anonimizado
                 AND earlier.fecha_atencion = later.fecha_atencion
WHERE later.codigo_anonimizado IS NOT NULL AND later.fecha_atencion IS NOT NULL
