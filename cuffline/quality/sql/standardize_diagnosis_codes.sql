WITH used AS (
    SELECT coddia, nullif(upper(regexp_replace(coddia, '[^A-Za-z0-9]', '', 'g')), '') AS clean_code,
           count(*) AS line_count
    FROM diagnosis_lines
    WHERE coddia IS NOT NULL
    GROUP BY ALL
), matched AS (
    SELECT *,
           (SELECT min(c.coddia) FROM diagnosis_catalog c WHERE c.coddia = used.coddia) AS same,
           (SELECT min(c.coddia) FROM diagnosis_catalog c
            WHERE upper(regexp_replace(c.coddia, '[^A-Za-z0-9]', '', 'g')) = clean_code) AS alike
    FROM used
)
SELECT coddia, clean_code,
       CASE WHEN same IS NOT NULL THEN 'exact' WHEN alike IS NOT NULL THEN 'repaired'
            ELSE 'unknown' END AS outcome,
       coalesce(same, alike) AS catalog_code,
       line_count
FROM matched
