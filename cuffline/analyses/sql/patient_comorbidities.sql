SELECT DISTINCT codigo_anonimizado, coddia
FROM silver_diagnoses JOIN silver_visits USING (id_registro_rel)
WHERE codigo_anonimizado IS NOT NULL
  AND coddia IN (SELECT coddia FROM diagnosis_catalog
                 EXCEPT
                 SELECT coddia FROM diagnosis_catalog WHERE contains(c10_nombre, 'HIPERTENS'))
