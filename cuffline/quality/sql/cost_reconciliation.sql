WITH amounts (kind, part, amount) AS (
    SELECT kind,
           CASE WHEN id_registro_rel IN (SELECT id_registro_rel FROM silver_visits)
                THEN 'cohort' ELSE 'outside' END,
           valor_neto
    FROM typed_item_lines
    UNION ALL SELECT 'medication', 'gold', costo_total_medicamentos FROM gold_consolidated
    UNION ALL SELECT 'supply', 'gold', costo_total_insumos FROM gold_consolidated
)
SELECT kind,
       coalesce(sum(amount) FILTER (part <> 'gold'), 0) AS silver_cost,
       coalesce(sum(amount) FILTER (part = 'cohort'), 0) AS cohort_cost,
       coalesce(sum(amount) FILTER (part = 'outside'), 0) AS outside_cost,
       coalesce(sum(amount) FILTER (part = 'gold'), 0) AS gold_cost,
       gold_cost / nullif(cohort_cost, 0) AS inflation
FROM (VALUES ('medication'), ('supply')) kinds (kind) LEFT JOIN amounts USING (kind)
GROUP BY kind
