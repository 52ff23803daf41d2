SELECT kind, code, name,
       count(*) AS line_count,
       coalesce(sum(cantidad_entregada), 0)::BIGINT AS units,
       round(coalesce(sum(valor_neto), 0), 3) AS cost,
       (row_number() OVER (PARTITION BY kind ORDER BY cost DESC, code))::INT AS position
FROM typed_item_lines LEFT JOIN catalog_names USING (kind, code)
WHERE code IS NOT NULL AND id_registro_rel IN (SELECT id_registro_rel FROM silver_visits)
GROUP BY kind, code, name
