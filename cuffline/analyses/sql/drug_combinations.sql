WITH named AS (
    SELECT id_registro_rel, cod_medicamento, name
    FROM cohort_visit_drugs
    LEFT JOIN catalog_names ON kind = 'medication' AND code = cod_medicamento
)
SELECT a.cod_medicamento AS code_a, b.cod_medicamento AS code_b, a.name AS name_a, b.name AS name_b,
       count(*) AS visits
FROM named a
JOIN named b ON a.id_registro_rel = b.id_registro_rel AND a.cod_medicamento < b.cod_medicamento
GROUP BY ALL
