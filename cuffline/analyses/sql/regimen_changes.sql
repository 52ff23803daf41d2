WITH regimens AS (
    SELECT codigo_anonimizado, fecha_atencion, list_sort(list(cod_medicamento)) AS drugs
    FROM daily_dispensings
    GROUP BY ALL
), compared AS (
    SELECT a.codigo_anonimizado, a.fecha_atencion, b.fecha_atencion AS previous_date,
           [drug FOR drug IN a.drugs IF NOT list_contains(b.drugs, drug)] AS gained,
           [drug FOR drug IN b.drugs IF NOT list_contains(a.drugs, drug)] AS lost
    FROM regimens a
    ASOF JOIN regimens b
        ON a.codigo_anonimizado = b.codigo_anonimizado AND a.fecha_atencion > b.fecha_atencion
)
SELECT codigo_anonimizado, fecha_atencion, previous_date,
       coalesce(array_to_string(gained, '|'), '') AS added,
       coalesce(array_to_string(lost, '|'), '') AS dropped,
       CASE WHEN lost = [] THEN 'extended' WHEN gained = [] THEN 'reduced' ELSE 'switched' END
           AS change_kind
FROM compared
WHERE gained <> [] OR lost <> []
