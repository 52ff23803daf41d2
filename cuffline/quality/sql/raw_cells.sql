-- Every cell of the five raw tables, with the raw visit id of its row.
SELECT 'visit_forms' AS table_name, *
FROM (SELECT id_registro_rel AS row_id, * FROM visit_forms)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'diagnosis_lines', *
FROM (SELECT id_registro_rel AS row_id, * FROM diagnosis_lines)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'medication_lines', *
FROM (SELECT id_registro_rel AS row_id, * FROM medication_lines)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'procedure_lines', *
FROM (SELECT id_registro_rel AS row_id, * FROM procedure_lines)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'supply_lines', *
FROM (SELECT id_registro_rel AS row_id, * FROM supply_lines)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
