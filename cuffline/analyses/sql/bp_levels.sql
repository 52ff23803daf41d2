SELECT CASE WHEN 0 IN (pres_art_sistolica, pres_art_diastolica) THEN 'missing'
            WHEN NOT is_valid THEN 'out_of_range'
            WHEN pres_art_sistolica >= 180 OR pres_art_diastolica >= 110 THEN 'severe'
            WHEN pres_art_sistolica >= 140 OR pres_art_diastolica >= 90 THEN 'high'
            WHEN pres_art_sistolica >= 130 OR pres_art_diastolica >= 85 THEN 'elevated'
            ELSE 'normal' END AS bp_level,
       count(*) AS visits,
       count(DISTINCT codigo_anonimizado) AS patients,
       count(*) / sum(count(*)) OVER () AS share
FROM rated_visit_forms
WHERE in_cohort
GROUP BY bp_level
