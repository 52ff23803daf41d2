WITH priced AS (
    SELECT *, valor_neto / cantidad_entregada AS unit_price
    FROM silver_medications
    WHERE cantidad_entregada > 0 AND valor_neto > 0
), prices AS (
    SELECT cod_medicamento, list_sort(list(unit_price)) AS sorted, count(*) AS n
    FROM priced
    GROUP BY ALL
), usual AS (
    SELECT cod_medicamento, (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) / 2 AS median_price
    FROM prices
    WHERE n >= 20
)
SELECT *
FROM priced JOIN usual USING (cod_medicamento)
WHERE unit_price > 5 * median_price OR unit_price < median_price / 5
