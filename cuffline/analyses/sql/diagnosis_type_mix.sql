SELECT coddia,
       count(*) FILTER (tipo_diagnostico = 'D') AS lines_d,
       count(*) FILTER (tipo_diagnostico = 'P') AS lines_p,
       count(*) FILTER (tipo_diagnostico = 'R') AS lines_r
FROM silver_diagnoses
WHERE id_registro_rel IN (SELECT id_registro_rel FROM silver_visits)
GROUP BY ALL
