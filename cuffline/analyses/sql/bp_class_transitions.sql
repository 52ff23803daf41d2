WITH levels AS (
    SELECT *, CASE WHEN systolic >= 180 OR diastolic >= 110 THEN 'severe'
                   WHEN systolic >= 140 OR diastolic >= 90 THEN 'high'
                   WHEN systolic >= 130 OR diastolic >= 85 THEN 'elevated'
                   ELSE 'normal' END AS level
    FROM measured_days
)
SELECT a.level AS from_level, b.level AS to_level,
       count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.level) AS share,
       avg(b.fecha_atencion - a.fecha_atencion) AS mean_gap_days
FROM levels a
ASOF JOIN levels b
    ON a.codigo_anonimizado = b.codigo_anonimizado AND a.fecha_atencion < b.fecha_atencion
GROUP BY a.level, b.level
