WITH numbers AS (
    SELECT row_number() OVER () AS row_no,
           COLUMNS(* EXCLUDE (codigo_anonimizado, sexo, servicio_prestacional, tipo_personal_salud,
                              target_destino, diagnostico_principal, tipo_diagnostico,
                              nombres_medicamentos))::DOUBLE
    FROM gold_visit_history
), cells AS MATERIALIZED (
    SELECT * FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE row_no)))
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       count(a.value + b.value) AS row_count,
       CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
             AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
            THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.feature < b.feature
GROUP BY a.feature, b.feature
