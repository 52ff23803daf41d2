WITH numbered AS (
    SELECT *, row_number() OVER () AS overall
    FROM (SELECT * FROM consolidated_visit_forms ORDER BY ALL NULLS FIRST)
)
SELECT departamento, distrito, id_registro_rel, fecha_atencion,
       * EXCLUDE (departamento, distrito, id_registro_rel, fecha_atencion,
                  codigo_serv_prestacional, in_cohort, overall)
         RENAME (destino_asegurado AS target_destino),
       lag(pres_art_sistolica, 1, -1) OVER patient AS sist_anterior,
       lag(pres_art_diastolica, 1, -1) OVER patient AS diast_anterior,
       coalesce(fecha_atencion - lag(fecha_atencion) OVER patient, -1)::INT
           AS dias_desde_ultima_cita
FROM numbered
WINDOW patient AS (PARTITION BY codigo_anonimizado ORDER BY fecha_atencion NULLS FIRST, overall)
