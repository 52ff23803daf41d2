-- The per-visit learning table with each visit's id and date, and whether it is the patient's last.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY codigo_anonimizado
        ORDER BY fecha_atencion NULLS FIRST, overall) AS visit_no
    FROM (SELECT *, row_number() OVER () AS overall
          FROM (SELECT * FROM gold_consolidated ORDER BY ALL NULLS FIRST))
)
SELECT * EXCLUDE (codigo_serv_prestacional, overall, visit_no)
         RENAME (destino_asegurado AS target_destino),
       lag(pres_art_sistolica, 1, -1) OVER patient AS sist_anterior,
       lag(pres_art_diastolica, 1, -1) OVER patient AS diast_anterior,
       coalesce(fecha_atencion - lag(fecha_atencion) OVER patient, -1)::INT
           AS dias_desde_ultima_cita,
       lead(visit_no) OVER patient IS NULL AS is_latest
FROM numbered
WINDOW patient AS (PARTITION BY codigo_anonimizado ORDER BY visit_no)
