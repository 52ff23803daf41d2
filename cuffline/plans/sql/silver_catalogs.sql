SELECT 'diagnosis' AS kind, coddia AS code, c10_nombre AS name, NULL::VARCHAR AS presentacion
FROM diagnosis_catalog
UNION ALL
SELECT 'medication', cod_medicamentos, nombre_medicamento, coalesce(presentacion, 'N/A')
FROM medication_catalog
UNION ALL SELECT 'procedure', cod_procedimiento, nombre_procedimiento, NULL FROM procedure_catalog
UNION ALL SELECT 'supply', cod_insumo, nombre_insumo, NULL FROM supply_catalog
