WITH sent (
    table_name, id_registro_rel, code, cantidad_entregada, valor_neto, fecha_corte, tipo
) AS (
    SELECT 'diagnosis_lines', id_registro_rel, coddia, NULL, NULL, fecha_corte,
           CASE WHEN tipo_diagnostico LIKE '%DEFINITIVO%' THEN 'D'
                WHEN tipo_diagnostico LIKE '%PRESUNTIVO%' THEN 'P'
                ELSE 'R' END
    FROM diagnosis_lines
    UNION ALL SELECT 'medication_lines', *, NULL FROM medication_lines
    UNION ALL SELECT 'procedure_lines', *, NULL FROM procedure_lines
    UNION ALL SELECT 'supply_lines', *, NULL FROM supply_lines
)
SELECT table_name, id_registro_rel, code, tipo AS tipo_diagnostico, cantidad_entregada, valor_neto
FROM sent
WHERE id_registro_rel IS NOT NULL
QUALIFY rank() OVER (PARTITION BY table_name, id_registro_rel ORDER BY fecha_corte DESC) = 1
