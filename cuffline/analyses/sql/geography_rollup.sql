WITH placed AS (
    SELECT * REPLACE (upper(trim(departamento, ' ')) AS departamento,
                      upper(trim(provincia, ' ')) AS provincia,
                      upper(trim(distrito, ' ')) AS distrito)
    FROM rated_visit_forms
)
SELECT (3 - grouping(departamento) - grouping(provincia) - grouping(distrito))::INT AS depth,
       departamento, provincia, distrito,
       count(*) AS visits,
       count(DISTINCT codigo_anonimizado) AS patients,
       count(*) FILTER (is_valid) AS readings,
       avg((pres_art_sistolica < 140 AND pres_art_diastolica < 90)::INT) FILTER (is_valid)
           AS controlled_share
FROM placed
GROUP BY ROLLUP (departamento, provincia, distrito)
