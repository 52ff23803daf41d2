WITH dated AS (
    SELECT codigo_anonimizado, coddia, tipo_diagnostico, fecha_atencion
    FROM silver_diagnoses JOIN dated_cohort_visits USING (id_registro_rel)
    WHERE coddia IS NOT NULL
), suspected AS (
    SELECT codigo_anonimizado, coddia, min(fecha_atencion) AS started
    FROM dated
    WHERE tipo_diagnostico = 'P'
    GROUP BY ALL
), delays AS (
    SELECT codigo_anonimizado, coddia,
           min(fecha_atencion - started)
               FILTER (tipo_diagnostico = 'D' AND fecha_atencion >= started) AS delay
    FROM suspected JOIN dated USING (codigo_anonimizado, coddia)
    GROUP BY ALL
)
SELECT coddia, count(*) AS cases, count(delay) AS confirmed, median(delay) AS median_days
FROM delays
GROUP BY ALL
