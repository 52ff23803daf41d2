SELECT id_registro_rel, count(cod_procedimiento) AS cant_procedimientos
FROM silver_procedures
WHERE id_registro_rel IS NOT NULL
GROUP BY id_registro_rel
