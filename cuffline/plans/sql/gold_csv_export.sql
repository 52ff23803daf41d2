WITH exported AS (
    SELECT 'history' AS dataset, * FROM gold_visit_history
    UNION ALL SELECT 'latest', * FROM gold_latest_visit
), padded AS (
    SELECT *, '^[\x00-\x20]+|[\x00-\x20]+$' AS padding FROM exported
)
SELECT * EXCLUDE (padding) REPLACE (
    nullif(regexp_replace(codigo_anonimizado, padding, '', 'g'), '') AS codigo_anonimizado,
    nullif(regexp_replace(servicio_prestacional, padding, '', 'g'), '') AS servicio_prestacional,
    nullif(regexp_replace(tipo_personal_salud, padding, '', 'g'), '') AS tipo_personal_salud,
    nullif(regexp_replace(target_destino, padding, '', 'g'), '') AS target_destino,
    nullif(regexp_replace(diagnostico_principal, padding, '', 'g'), '') AS diagnostico_principal,
    nullif(regexp_replace(nombres_medicamentos, padding, '', 'g'), '') AS nombres_medicamentos)
FROM padded
