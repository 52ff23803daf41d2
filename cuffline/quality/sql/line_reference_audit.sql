WITH lines AS (
    SELECT kind, id_registro_rel AS id, code FROM typed_item_lines
    UNION ALL SELECT 'diagnosis', id_registro_rel, coddia FROM silver_diagnoses
), classified AS (
    SELECT kind || '_lines' AS table_name,
           CASE WHEN id IS NULL THEN 'no_id'
                WHEN id IN (SELECT id_registro_rel FROM silver_visits) THEN 'cohort'
                WHEN id IN (SELECT id_registro_rel FROM typed_visit_forms) THEN 'elsewhere'
                ELSE 'no_visit' END AS visit_status,
           CASE WHEN code IS NULL THEN 'no_code'
                WHEN EXISTS (FROM silver_catalogs c
                             WHERE c.kind = lines.kind AND c.code = lines.code)
                THEN 'listed' ELSE 'unlisted' END AS code_status
    FROM lines
)
SELECT *, count(*) AS line_count FROM classified GROUP BY ALL
