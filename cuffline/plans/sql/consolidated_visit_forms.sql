-- Every form with its summaries, followed by its place and whether it is in the cohort.
SELECT v.id_registro_rel,
       v.* EXCLUDE (id_registro_rel, departamento, provincia, distrito, fecha_corte, in_cohort),
       coalesce(diagnostico_principal, 'SIN DIAGNOSTICO') AS diagnostico_principal,
       tipo_diagnostico,
       coalesce(cant_tipos_medicamentos, 0) AS cant_tipos_medicamentos,
       coalesce(total_medicamentos_entregados, 0) AS total_medicamentos_entregados,
       coalesce(costo_total_medicamentos, 0) AS costo_total_medicamentos,
       coalesce(nombres_medicamentos, 'SIN MEDICACION') AS nombres_medicamentos,
       coalesce(cant_procedimientos, 0) AS cant_procedimientos,
       coalesce(cant_insumos, 0) AS cant_insumos,
       coalesce(costo_total_insumos, 0) AS costo_total_insumos,
       departamento,
       distrito,
       in_cohort
FROM typed_visit_forms v
LEFT JOIN principal_diagnosis d ON v.id_registro_rel = d.id_registro_rel
LEFT JOIN visit_medication_summary m ON v.id_registro_rel = m.id_registro_rel
LEFT JOIN visit_procedure_summary p ON v.id_registro_rel = p.id_registro_rel
LEFT JOIN visit_supply_summary s ON v.id_registro_rel = s.id_registro_rel
