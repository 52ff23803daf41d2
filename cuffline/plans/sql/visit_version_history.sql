WITH keyed AS (
    SELECT TRY_CAST(regexp_extract(id_registro_rel, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1)
                    AS BIGINT) AS id,
           CASE WHEN fecha_corte SIMILAR TO '[0-9]{8}' AND fecha_corte >= '0001'
                THEN try_strptime(fecha_corte, '%Y%m%d')::DATE END AS valid_from,
           fecha_atencion, pres_art_sistolica, pres_art_diastolica, destino_asegurado, distrito
    FROM visit_forms
), sent AS (
    SELECT *, [fecha_atencion, pres_art_sistolica, pres_art_diastolica, destino_asegurado, distrito]
              AS state
    FROM keyed
    WHERE id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, valid_from
        ORDER BY fecha_atencion DESC, pres_art_sistolica DESC, pres_art_diastolica DESC,
                 destino_asegurado DESC, distrito DESC) = 1
), changes AS (
    SELECT * FROM sent
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT id AS id_registro_rel,
       (row_number() OVER visit)::INT AS version_no,
       valid_from,
       lead(valid_from) OVER visit AS valid_to,
       * EXCLUDE (id, valid_from, state)
FROM changes
WINDOW visit AS (PARTITION BY id ORDER BY valid_from)
