WITH stored (table_name, id, units, cost) AS (
    SELECT 'silver_medications', id_registro_rel, cantidad_entregada, valor_neto
    FROM silver_medications
    UNION ALL
    SELECT 'silver_supplies', id_registro_rel, cantidad_entregada, valor_neto FROM silver_supplies
    UNION ALL
    SELECT 'silver_procedures', id_registro_rel, cantidad_entregada, NULL FROM silver_procedures
    UNION ALL SELECT 'silver_diagnoses', id_registro_rel, NULL, NULL FROM silver_diagnoses
    UNION ALL SELECT 'silver_visits', id_registro_rel, NULL, NULL FROM silver_visits
), expected AS (
    SELECT 'silver_' || unnest(['visits', 'diagnoses', 'procedures', 'medications', 'supplies'])
           AS table_name
)
SELECT expected.table_name,
       count(stored.table_name) AS row_count,
       count(stored.table_name) - count(id) AS null_ids,
       count(DISTINCT id) AS distinct_ids,
       sum(units)::BIGINT AS units,
       sum(cost) AS cost
FROM expected LEFT JOIN stored ON expected.table_name = stored.table_name
GROUP BY expected.table_name
