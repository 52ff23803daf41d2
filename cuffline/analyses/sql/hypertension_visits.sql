SELECT fecha_atencion, edad, sexo, pres_art_sistolica, pres_art_diastolica, diagnostico_principal,
       nombres_medicamentos, costo_total_medicamentos
FROM gold_consolidated
WHERE contains(diagnostico_principal, 'HIPERTENS')
