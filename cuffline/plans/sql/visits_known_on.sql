SELECT * EXCLUDE (valid_to)
FROM visit_version_history
WHERE valid_from <= DATE '2023-12-31'
QUALIFY version_no = max(version_no) OVER (PARTITION BY id_registro_rel)
