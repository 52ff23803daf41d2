SELECT codigo_anonimizado,
       count(*) FILTER (sexo = 'F') AS female_visits,
       count(*) FILTER (sexo = 'M') AS male_visits,
       (min(year(fecha_atencion) - edad) FILTER (edad BETWEEN 0 AND 120))::INT AS first_birth_year,
       (max(year(fecha_atencion) - edad) FILTER (edad BETWEEN 0 AND 120))::INT AS last_birth_year
FROM silver_visits
WHERE codigo_anonimizado IS NOT NULL
GROUP BY codigo_anonimizado
HAVING count(DISTINCT sexo) = 2 OR last_birth_year - first_birth_year > 1
