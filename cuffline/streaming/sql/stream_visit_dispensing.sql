SELECT id_registro_rel, try_strptime(v.fecha_corte, '%Y%m%d')::DATE AS fecha_corte,
       codigo_anonimizado, fecha_atencion, code AS cod_medicamento, cantidad_entregada, valor_neto
FROM typed_visit_forms v JOIN typed_item_lines USING (id_registro_rel, fecha_corte)
WHERE in_cohort AND kind = 'medication'
  AND v.fecha_corte SIMILAR TO '[0-9]{8}' AND v.fecha_corte >= '0001'
  AND try_strptime(v.fecha_corte, '%Y%m%d') IS NOT NULL
