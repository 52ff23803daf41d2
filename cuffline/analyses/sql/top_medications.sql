SELECT cod_medicamento,
       (row_number() OVER (ORDER BY count(*) DESC, cod_medicamento))::INT AS position,
       name AS nombre_medicamento,
       count(*) AS visits
FROM cohort_visit_drugs LEFT JOIN catalog_names ON kind = 'medication' AND code = cod_medicamento
GROUP BY cod_medicamento, name
QUALIFY position <= 20
