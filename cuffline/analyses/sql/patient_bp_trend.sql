WITH fitted AS (
    SELECT codigo_anonimizado,
           count(*) AS measured_days,
           (max(fecha_atencion) - min(fecha_atencion))::INT AS span_days,
           avg(systolic) AS mean_systolic,
           regr_slope(systolic, fecha_atencion - DATE '2023-01-01') * 365 AS slope
    FROM measured_days
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT * EXCLUDE (slope), CASE WHEN abs(slope) < 1e-6 THEN 0 ELSE slope END AS slope_per_year
FROM fitted
