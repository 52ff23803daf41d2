-- The forms of exactly the study district, lightly typed, with their cut-off.
WITH digits AS (
    SELECT *, regexp_extract(
        COLUMNS('^(dias_hosp|pres_art_.*)$'), '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1)
        AS "digits_\1"
    FROM visit_forms
    WHERE departamento = 'LIMA' AND lower(distrito) = 'san juan de miraflores'
)
SELECT id_registro_rel,
       codigo_anonimizado,
       CASE WHEN sexo LIKE '%FEMENINO%' THEN 'F' ELSE 'M' END AS sexo,
       edad,
       nivel_eess,
       codigo_serv_prestacional,
       servicio_prestacional,
       coalesce(TRY_CAST(digits_dias_hosp AS BIGINT), 0) AS dias_hosp,
       coalesce(TRY_CAST(digits_pres_art_sistolica AS BIGINT), 0) AS pres_art_sistolica,
       coalesce(TRY_CAST(digits_pres_art_diastolica AS BIGINT), 0) AS pres_art_diastolica,
       tipo_personal_salud,
       destino_asegurado,
       CASE WHEN fecha_atencion SIMILAR TO '[0-9]{8}' AND fecha_atencion >= '0001'
            THEN try_strptime(fecha_atencion, '%Y%m%d')::DATE END AS fecha_atencion,
       (fecate_post_fecfed IS NOT DISTINCT FROM 'SI')::INT AS fecate_post_fecfed,
       (es_capita IS NOT DISTINCT FROM 'S')::INT AS es_capita,
       digits.fecha_atencion AS periodo_atencion,
       fecha_corte
FROM digits
