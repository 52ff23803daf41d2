WITH candidates AS (
    SELECT *,
           regexp_extract(value, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS digits,
           regexp_extract(
               value,
               '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1)
               AS number
    FROM raw_cells
    WHERE value IS NOT NULL
)
SELECT table_name, row_id AS id_registro_rel, column_name, value AS raw_value
FROM candidates
WHERE CASE
    WHEN column_name = 'id_registro_rel' THEN TRY_CAST(digits AS BIGINT) IS NULL
    WHEN column_name IN ('edad', 'nivel_eess', 'dias_hosp', 'pres_art_sistolica',
                         'pres_art_diastolica', 'cantidad_entregada')
        THEN TRY_CAST(digits AS INT) IS NULL
    WHEN column_name = 'valor_neto' THEN isfinite(TRY_CAST(number AS DOUBLE)) IS NOT TRUE
    WHEN column_name = 'fecha_atencion'
        THEN value NOT SIMILAR TO '[0-9]{8}' OR value < '0001'
             OR try_strptime(value, '%Y%m%d') IS NULL
END
