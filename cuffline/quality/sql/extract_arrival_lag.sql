WITH first_sent AS (
    SELECT DISTINCT ON (id_registro_rel)
           fecha_atencion, try_strptime(fecha_corte, '%Y%m%d')::DATE AS sent
    FROM typed_visit_forms
    WHERE id_registro_rel IS NOT NULL AND fecha_atencion IS NOT NULL
      AND fecha_corte SIMILAR TO '[0-9]{8}' AND fecha_corte >= '0001' AND sent IS NOT NULL
    ORDER BY sent, fecha_atencion
), lags AS (
    SELECT date_trunc('month', fecha_atencion)::DATE AS month_start,
           date_diff('month', fecha_atencion, sent)::INT AS months_late,
           count(*) AS visits
    FROM first_sent
    GROUP BY ALL
), rated AS (
    SELECT *, date_diff('month', month_start,
                        (SELECT max(month_start + to_months(months_late)) FROM lags)) AS age,
           min(months_late) OVER (PARTITION BY month_start) AS first_delay
    FROM lags
), labelled AS (
    SELECT *, CASE WHEN age < 0 OR first_delay > 120 THEN 'placeholder'
                   WHEN age >= 12 THEN 'mature' ELSE 'open' END AS status
    FROM rated
), estimated AS (
    SELECT *, sum(visits) OVER (PARTITION BY month_start) / CASE status
               WHEN 'mature' THEN 1
               WHEN 'open' THEN (SELECT sum(visits) FILTER (months_late <= own.age) / sum(visits)
                                 FROM labelled WHERE status = 'mature') END AS expected_visits
    FROM labelled own
)
SELECT * EXCLUDE (age, first_delay),
       sum(visits) OVER (PARTITION BY month_start ORDER BY months_late) / expected_visits
           AS completeness
FROM estimated
