SELECT * EXCLUDE (departamento, provincia, distrito, in_cohort)
FROM typed_visit_forms
WHERE id_registro_rel IS NOT NULL
QUALIFY in_cohort AND row_number() OVER (
    PARTITION BY id_registro_rel
    ORDER BY fecha_corte DESC, in_cohort DESC, codigo_anonimizado DESC, sexo DESC, edad DESC,
             nivel_eess DESC, codigo_serv_prestacional DESC, servicio_prestacional DESC,
             dias_hosp DESC, pres_art_sistolica DESC, pres_art_diastolica DESC,
             tipo_personal_salud DESC, destino_asegurado DESC, fecha_atencion DESC,
             fecate_post_fecfed DESC, es_capita DESC) = 1
