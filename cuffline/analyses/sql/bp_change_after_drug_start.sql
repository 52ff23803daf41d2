WITH starts AS (
    SELECT codigo_anonimizado, cod_medicamento, min(fecha_atencion) AS started
    FROM daily_dispensings
    GROUP BY ALL
), responses AS (
    SELECT codigo_anonimizado, cod_medicamento,
           arg_max(systolic, fecha_atencion) FILTER (started - fecha_atencion BETWEEN 0 AND 90)
               AS baseline,
           arg_min(systolic, fecha_atencion) FILTER (fecha_atencion - started BETWEEN 30 AND 180)
               AS follow_up
    FROM starts JOIN measured_days USING (codigo_anonimizado)
    GROUP BY ALL
)
SELECT cod_medicamento, count(*) AS patients, avg(baseline) AS mean_before,
       avg(follow_up) AS mean_after, count(*) FILTER (follow_up < baseline) AS improved
FROM responses
WHERE baseline IS NOT NULL AND follow_up IS NOT NULL
GROUP BY ALL
