WITH attended AS (
    SELECT DISTINCT codigo_anonimizado, id_registro_rel FROM silver_visits
), attendance AS (
    SELECT codigo_anonimizado,
           count(*) AS visits,
           min(fecha_atencion) AS first_date,
           max(fecha_atencion) AS last_date,
           coalesce(sum(dias_hosp) FILTER (dias_hosp > 0), 0)::BIGINT AS hospital_days,
           avg(pres_art_sistolica) FILTER (is_valid) AS mean_systolic
    FROM rated_visit_forms
    WHERE in_cohort AND codigo_anonimizado IS NOT NULL
    GROUP BY ALL
), diagnosed AS (
    SELECT codigo_anonimizado, count(DISTINCT coddia) AS diagnoses
    FROM attended JOIN silver_diagnoses USING (id_registro_rel)
    GROUP BY ALL
), treated AS (
    SELECT codigo_anonimizado,
           count(DISTINCT code) FILTER (kind = 'medication') AS drugs,
           count(code) FILTER (kind = 'procedure') AS procedure_count,
           sum(valor_neto) FILTER (kind = 'medication') AS medication_cost,
           sum(valor_neto) FILTER (kind = 'supply') AS supply_cost
    FROM attended JOIN typed_item_lines USING (id_registro_rel)
    GROUP BY ALL
)
SELECT attendance.*,
       coalesce(diagnoses, 0) AS diagnoses,
       coalesce(drugs, 0) AS drugs,
       coalesce(procedure_count, 0) AS procedure_count,
       coalesce(medication_cost, 0) AS medication_cost,
       coalesce(supply_cost, 0) AS supply_cost
FROM attendance
LEFT JOIN diagnosed USING (codigo_anonimizado)
LEFT JOIN treated USING (codigo_anonimizado)
