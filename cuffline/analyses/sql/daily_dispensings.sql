SELECT codigo_anonimizado, cod_medicamento, fecha_atencion, sum(cantidad_entregada) AS units
FROM silver_medications
JOIN (SELECT DISTINCT id_registro_rel, codigo_anonimizado, fecha_atencion FROM dated_cohort_visits)
    USING (id_registro_rel)
WHERE cod_medicamento IS NOT NULL AND cantidad_entregada > 0
GROUP BY ALL
