SELECT codigo_anonimizado, id_registro_rel, fecha_atencion,
       lag(fecha_atencion) OVER patient AS fecha_atencion_anterior,
       (fecha_atencion - lag(fecha_atencion) OVER patient)::INT AS dias_desde_anterior
FROM silver_visits
WINDOW patient AS (
    PARTITION BY codigo_anonimizado
    ORDER BY fecha_atencion NULLS FIRST, id_registro_rel NULLS FIRST)
