WITH keyed (table_name, key_value, whole_row) AS (
    SELECT 'visit_forms',
           TRY_CAST(regexp_extract(id_registro_rel, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1)
                    AS BIGINT)::VARCHAR,
           [*COLUMNS(*)]
    FROM visit_forms
    UNION ALL SELECT 'diagnosis_catalog', coddia, [*COLUMNS(*)] FROM diagnosis_catalog
    UNION ALL SELECT 'medication_catalog', cod_medicamentos, [*COLUMNS(*)] FROM medication_catalog
    UNION ALL SELECT 'procedure_catalog', cod_procedimiento, [*COLUMNS(*)] FROM procedure_catalog
    UNION ALL SELECT 'supply_catalog', cod_insumo, [*COLUMNS(*)] FROM supply_catalog
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT whole_row) AS variants
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
