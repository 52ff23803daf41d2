WITH chosen AS (
    SELECT *
    FROM silver_diagnoses
    WHERE id_registro_rel IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_registro_rel
        ORDER BY strpos('DPR', tipo_diagnostico), coddia NULLS FIRST) = 1
)
SELECT id_registro_rel, c10_nombre AS diagnostico_principal, tipo_diagnostico
FROM chosen LEFT JOIN diagnosis_catalog USING (coddia)
