SELECT DISTINCT id_registro_rel, cod_medicamento
FROM silver_medications
WHERE cod_medicamento IS NOT NULL AND id_registro_rel IN (SELECT id_registro_rel FROM silver_visits)
