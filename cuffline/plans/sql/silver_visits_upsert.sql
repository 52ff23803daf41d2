-- Later loads have greater cut-offs, so an id ends with its greatest row of all.
SELECT * EXCLUDE (fecha_corte),
       CASE WHEN NOT bool_or((fecha_corte > '20231231') IS TRUE) OVER visit THEN 'kept'
            WHEN bool_and((fecha_corte > '20231231') IS TRUE) OVER visit THEN 'inserted'
            ELSE 'updated' END AS last_action
FROM exact_district_forms
WHERE id_registro_rel IS NOT NULL
WINDOW visit AS (PARTITION BY id_registro_rel)
QUALIFY row_number() OVER (
    PARTITION BY id_registro_rel
    ORDER BY fecha_corte DESC, codigo_anonimizado DESC, sexo DESC, edad DESC, nivel_eess DESC,
             codigo_serv_prestacional DESC, servicio_prestacional DESC, dias_hosp DESC,
             pres_art_sistolica DESC, pres_art_diastolica DESC, tipo_personal_salud DESC,
             destino_asegurado DESC, fecha_atencion DESC, fecate_post_fecfed DESC, es_capita DESC,
             periodo_atencion DESC) = 1
