-- Medication, procedure and supply lines together, typed.
WITH items (kind, id, code, quantity, cost, fecha_corte) AS (
    SELECT 'medication', * FROM medication_lines
    UNION ALL SELECT 'procedure', * FROM procedure_lines
    UNION ALL SELECT 'supply', * FROM supply_lines
), numbers AS (
    SELECT *, TRY_CAST(regexp_extract(
        cost, '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1)
        AS DOUBLE) AS amount
    FROM items
)
SELECT kind,
       TRY_CAST(regexp_extract(id, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)
           AS id_registro_rel,
       code,
       TRY_CAST(regexp_extract(quantity, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INT)
           AS cantidad_entregada,
       CASE WHEN isfinite(amount) THEN amount END AS valor_neto,
       fecha_corte
FROM numbers
