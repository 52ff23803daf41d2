SELECT TRY_CAST(regexp_extract(id_registro_rel, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1)
                AS BIGINT) AS id_registro_rel,
       coddia,
       CASE WHEN tipo_diagnostico LIKE '%DEFINITIVO%' THEN 'D'
            WHEN tipo_diagnostico LIKE '%PRESUNTIVO%' THEN 'P'
            ELSE 'R' END AS tipo_diagnostico
FROM diagnosis_lines
