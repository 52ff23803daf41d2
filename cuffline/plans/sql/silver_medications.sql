SELECT id_registro_rel, code AS cod_medicamento, cantidad_entregada, valor_neto
FROM typed_item_lines
WHERE kind = 'medication'
