-- Every typed form with its age band and whether its reading is valid.
SELECT *,
       CASE WHEN edad <= 29 THEN '< 30' WHEN edad <= 50 THEN '30-50'
            WHEN edad <= 70 THEN '51-70' ELSE '> 70' END AS grupo_edad,
       pres_art_sistolica BETWEEN 60 AND 260 AND pres_art_diastolica BETWEEN 30 AND 160
           AND pres_art_sistolica > pres_art_diastolica AS is_valid
FROM typed_visit_forms
