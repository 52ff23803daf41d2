WITH starts AS (
    SELECT codigo_anonimizado, clase, min(fecha_atencion) AS started
    FROM daily_dispensings JOIN medication_classes USING (cod_medicamento)
    WHERE grupo = 'ANTIHIPERTENSIVO' AND clase IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT codigo_anonimizado, started, string_agg(clase, ' + ' ORDER BY clase) AS step
    FROM starts
    GROUP BY ALL
), paths AS (
    SELECT (row_number() OVER patient)::INT AS step_no,
           string_agg(step, ' > ') OVER patient AS pathway,
           lead(started) OVER patient IS NULL AS is_last,
           started - lag(started) OVER patient AS days
    FROM steps
    WINDOW patient AS (PARTITION BY codigo_anonimizado ORDER BY started)
)
SELECT step_no, pathway, count(*) AS patients, count(*) FILTER (is_last) AS ended_here,
       median(days) AS median_days
FROM paths
GROUP BY ALL
