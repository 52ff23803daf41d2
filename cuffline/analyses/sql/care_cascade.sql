WITH seen AS (
    SELECT DISTINCT codigo_anonimizado, year(fecha_atencion)::INT AS visit_year
    FROM dated_cohort_visits
), measured AS (
    SELECT codigo_anonimizado, year(fecha_atencion)::INT AS visit_year,
           arg_max(systolic < 140 AND diastolic < 90, fecha_atencion) AS is_controlled
    FROM measured_days
    GROUP BY ALL
), treated AS (
    SELECT DISTINCT codigo_anonimizado, year(fecha_atencion)::INT AS visit_year, true AS is_treated
    FROM daily_dispensings
)
SELECT visit_year,
       count(*) AS seen,
       count(is_controlled) AS measured,
       count(is_controlled) FILTER (is_treated) AS treated,
       count(*) FILTER (is_treated AND is_controlled) AS controlled
FROM seen
LEFT JOIN measured USING (codigo_anonimizado, visit_year)
LEFT JOIN treated USING (codigo_anonimizado, visit_year)
GROUP BY ALL
