SELECT id_registro_rel, count(cod_insumo) AS cant_insumos, sum(valor_neto) AS costo_total_insumos
FROM silver_supplies
WHERE id_registro_rel IS NOT NULL
GROUP BY id_registro_rel
