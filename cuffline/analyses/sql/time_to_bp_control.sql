WITH followed AS (
    SELECT bool_or(systolic < 140 AND diastolic < 90) AS reached,
           coalesce(min(fecha_atencion) FILTER (systolic < 140 AND diastolic < 90),
                    max(fecha_atencion)) - min(fecha_atencion) AS duration
    FROM measured_days
    GROUP BY codigo_anonimizado
    HAVING arg_min(systolic >= 140 OR diastolic >= 90, fecha_atencion)
), endings AS (
    SELECT duration::INT AS duration_days,
           (SELECT count(*) FROM followed other WHERE other.duration >= followed.duration)
               AS at_risk,
           count(*) FILTER (reached) AS controlled,
           count(*) FILTER (NOT reached) AS censored
    FROM followed
    GROUP BY duration
)
SELECT *, product(1 - controlled / at_risk) OVER (ORDER BY duration_days) AS still_uncontrolled
FROM endings
