-- Every form, typed, with its raw place and cut-off and whether it is in the cohort.
WITH digits AS (
    SELECT *, regexp_extract(
        COLUMNS('^(id_registro_rel|edad|nivel_eess|dias_hosp|pres_art_.*)$'),
        '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS "digits_\1"
    FROM visit_forms
)
SELECT codigo_anonimizado,
       TRY_CAST(digits_id_registro_rel AS BIGINT) AS id_registro_rel,
       CASE WHEN sexo LIKE '%FEMENINO%' THEN 'F' ELSE 'M' END AS sexo,
       TRY_CAST(digits_edad AS INT) AS edad,
       TRY_CAST(digits_nivel_eess AS INT) AS nivel_eess,
       codigo_serv_prestacional,
       servicio_prestacional,
       coalesce(TRY_CAST(digits_dias_hosp AS INT), 0) AS dias_hosp,
       coalesce(TRY_CAST(digits_pres_art_sistolica AS INT), 0) AS pres_art_sistolica,
       coalesce(TRY_CAST(digits_pres_art_diastolica AS INT), 0) AS pres_art_diastolica,
       tipo_personal_salud,
       destino_asegurado,
       CASE WHEN fecha_atencion SIMILAR TO '[0-9]{8}' AND fecha_atencion >= '0001'
            THEN try_strptime(fecha_atencion, '%Y%m%d')::DATE END AS fecha_atencion,
       (fecate_post_fecfed IS NOT DISTINCT FROM 'SI')::INT AS fecate_post_fecfed,
       (es_capita IS NOT DISTINCT FROM 'S')::INT AS es_capita,
       departamento,
       provincia,
       distrito,
       fecha_corte,
       (departamento = 'LIMA' AND lower(distrito) LIKE '%san juan de miraflores%') IS TRUE
           AS in_cohort
FROM digits
