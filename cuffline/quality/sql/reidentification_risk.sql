SELECT sexo, edad, nivel_eess, diagnostico_principal, count(*) AS patients
FROM gold_latest_visit
WHERE codigo_anonimizado IS NOT NULL
GROUP BY ALL
HAVING count(*) < 5
