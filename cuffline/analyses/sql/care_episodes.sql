WITH gaps AS (
    SELECT codigo_anonimizado, fecha_atencion,
           fecha_atencion - lag(fecha_atencion) OVER (
               PARTITION BY codigo_anonimizado ORDER BY fecha_atencion) AS gap
    FROM dated_cohort_visits
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 90) OVER (
        PARTITION BY codigo_anonimizado ORDER BY fecha_atencion)::INT AS episode_no
    FROM gaps
)
SELECT codigo_anonimizado, episode_no,
       min(fecha_atencion) AS start_date,
       max(fecha_atencion) AS end_date,
       count(*) AS visits,
       count(DISTINCT fecha_atencion) AS visit_days,
       (lead(start_date) OVER (PARTITION BY codigo_anonimizado ORDER BY episode_no) - end_date)::INT
           AS break_days
FROM numbered
GROUP BY codigo_anonimizado, episode_no
