WITH joined AS (
    SELECT *, date_trunc('month', min(fecha_atencion) OVER (PARTITION BY codigo_anonimizado))::DATE
              AS first_month
    FROM dated_cohort_visits
), active AS (
    SELECT first_month, date_diff('month', first_month, fecha_atencion)::INT AS months_since,
           count(DISTINCT codigo_anonimizado) AS active_patients
    FROM joined
    GROUP BY ALL
), sizes AS (
    SELECT first_month, count(DISTINCT codigo_anonimizado) AS starting_patients
    FROM joined
    GROUP BY ALL
)
SELECT *, active_patients / starting_patients AS retention
FROM active JOIN sizes USING (first_month)
