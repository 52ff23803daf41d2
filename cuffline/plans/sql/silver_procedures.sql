SELECT id_registro_rel, code AS cod_procedimiento, cantidad_entregada
FROM typed_item_lines
WHERE kind = 'procedure'
