SELECT year(fecha_atencion)::INT AS visit_year, diagnostico_principal,
       count(*) AS visits,
       sum(costo_total_medicamentos) AS medication_cost,
       sum(costo_total_insumos) AS supply_cost,
       avg(costo_total_medicamentos + costo_total_insumos) AS cost_per_visit
FROM gold_consolidated
GROUP BY ALL
