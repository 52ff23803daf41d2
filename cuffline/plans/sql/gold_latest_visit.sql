SELECT * EXCLUDE (id_registro_rel, fecha_atencion, is_latest)
FROM keyed_visit_history
WHERE is_latest
