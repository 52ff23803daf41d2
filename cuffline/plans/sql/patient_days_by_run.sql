-- The patient-day history from the rows extracted up to 2023 (run 1) and from all rows (run 2).
WITH lines AS (
    SELECT TRY_CAST(regexp_extract(id_registro_rel, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1)
                    AS BIGINT) AS id,
           CASE WHEN tipo_diagnostico LIKE '%DEFINITIVO%' THEN 'D'
                WHEN tipo_diagnostico LIKE '%PRESUNTIVO%' THEN 'P'
                ELSE 'R' END AS tipo,
           coddia, c10_nombre, fecha_corte
    FROM diagnosis_lines JOIN diagnosis_catalog USING (coddia)
), paired AS (
    SELECT id, tipo, coddia,
           codigo_anonimizado, sexo, id_registro_rel, fecha_atencion, edad, nivel_eess,
           codigo_serv_prestacional, servicio_prestacional, dias_hosp, pres_art_sistolica,
           pres_art_diastolica, tipo_personal_salud, fecate_post_fecfed, es_capita,
           destino_asegurado, periodo_atencion, tipo AS tipo_diagnostico,
           c10_nombre AS nombre_diagnostico,
           unnest(CASE WHEN greatest(v.fecha_corte, lines.fecha_corte) > '20231231'
                       THEN [2] ELSE [1, 2] END) AS run
    FROM exact_district_forms v
    JOIN lines ON id = TRY_CAST(
        regexp_extract(id_registro_rel, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)
), numbered AS (
    SELECT *, row_number() OVER () AS overall FROM (SELECT * FROM paired ORDER BY ALL NULLS FIRST)
)
SELECT * EXCLUDE (id, tipo, coddia, overall),
       lag(fecha_atencion) OVER patient AS fecha_atencion_anterior,
       lag(pres_art_sistolica) OVER patient AS sist_anterior,
       lag(pres_art_diastolica) OVER patient AS diast_anterior,
       lag(destino_asegurado) OVER patient AS destino_anterior
FROM numbered
WINDOW patient AS (
    PARTITION BY run, codigo_anonimizado ORDER BY fecha_atencion NULLS FIRST, overall)
QUALIFY overall = min(overall) OVER (PARTITION BY run, codigo_anonimizado, fecha_atencion)
