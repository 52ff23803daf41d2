SELECT CASE WHEN edad <= 29 THEN '< 30' WHEN edad <= 50 THEN '30-50'
            WHEN edad <= 70 THEN '51-70' ELSE '> 70' END AS grupo_edad,
       avg(pres_art_sistolica) AS prom_sistolica,
       avg(pres_art_diastolica) AS prom_diastolica,
       count(*) AS total_atenciones
FROM gold_consolidated
GROUP BY ALL
