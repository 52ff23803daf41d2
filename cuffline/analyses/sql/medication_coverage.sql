-- Follows the stock from one dispensing to the next.
WITH RECURSIVE refills AS (
    SELECT *, row_number() OVER drug AS refill_no,
           lead(fecha_atencion) OVER drug - fecha_atencion AS days
    FROM daily_dispensings
    WINDOW drug AS (PARTITION BY codigo_anonimizado, cod_medicamento ORDER BY fecha_atencion)
    QUALIFY days IS NOT NULL
), stock AS (
    SELECT codigo_anonimizado, cod_medicamento, refill_no, days, units AS in_hand
    FROM refills
    WHERE refill_no = 1
    UNION ALL
    SELECT r.codigo_anonimizado, r.cod_medicamento, r.refill_no, r.days,
           greatest(s.in_hand - s.days, 0) + r.units
    FROM stock s
    JOIN refills r ON r.codigo_anonimizado = s.codigo_anonimizado
                  AND r.cod_medicamento = s.cod_medicamento AND r.refill_no = s.refill_no + 1
)
SELECT codigo_anonimizado, cod_medicamento,
       count(*) + 1 AS dispensing_days,
       sum(days)::INT AS period_days,
       sum(least(days, in_hand))::INT AS covered_days,
       covered_days / period_days AS coverage
FROM stock
GROUP BY codigo_anonimizado, cod_medicamento
