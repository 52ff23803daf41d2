SELECT id_registro_rel,
       count(cod_medicamento) AS cant_tipos_medicamentos,
       sum(cantidad_entregada)::BIGINT AS total_medicamentos_entregados,
       sum(valor_neto) AS costo_total_medicamentos,
       coalesce(string_agg(DISTINCT nombre_medicamento, ' | ' ORDER BY nombre_medicamento), '')
           AS nombres_medicamentos
FROM silver_medications LEFT JOIN medication_catalog ON cod_medicamento = cod_medicamentos
WHERE id_registro_rel IS NOT NULL
GROUP BY id_registro_rel
