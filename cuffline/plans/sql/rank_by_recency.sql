SELECT *, row_number() OVER (
    PARTITION BY codigo_anonimizado
    ORDER BY fecha_atencion DESC, id_registro_rel DESC, sexo DESC, edad DESC, nivel_eess DESC,
             codigo_serv_prestacional DESC, servicio_prestacional DESC, dias_hosp DESC,
             pres_art_sistolica DESC, pres_art_diastolica DESC, tipo_personal_salud DESC,
             destino_asegurado DESC, fecate_post_fecfed DESC, es_capita DESC)::INT AS rn
FROM silver_visits
