SELECT coddia, name AS c10_nombre, count(*) AS patients,
       count(*) / (SELECT count(DISTINCT codigo_anonimizado) FROM silver_visits) AS prevalence
FROM patient_comorbidities JOIN catalog_names ON kind = 'diagnosis' AND code = coddia
GROUP BY coddia, name
