SELECT v.*, d.coddia, tipo_diagnostico, c10_nombre AS nombre_diagnostico
FROM silver_visits_exact_district v
JOIN silver_diagnoses d ON d.id_registro_rel = TRY_CAST(
    regexp_extract(v.id_registro_rel, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)
JOIN diagnosis_catalog c ON c.coddia = d.coddia
