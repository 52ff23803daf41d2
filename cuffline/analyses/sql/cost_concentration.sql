WITH ranked AS (
    SELECT medication_cost + supply_cost AS spent,
           ceil(10 * row_number() OVER (ORDER BY spent DESC) / count(*) OVER ())::INT AS decile
    FROM patient_profile
)
SELECT decile, count(*) AS patients, sum(spent) AS cost,
       sum(cost) OVER (ORDER BY decile) / nullif(sum(cost) OVER (), 0) AS cumulative_share
FROM ranked
GROUP BY decile
