SELECT diagnostico_principal, cod_procedimiento, name AS nombre_procedimiento,
       count(*) AS line_count,
       count(DISTINCT id_registro_rel) AS visits
FROM (SELECT DISTINCT id_registro_rel, diagnostico_principal FROM gold_consolidated)
JOIN silver_procedures USING (id_registro_rel)
LEFT JOIN catalog_names ON kind = 'procedure' AND code = cod_procedimiento
WHERE cod_procedimiento IS NOT NULL
GROUP BY ALL
