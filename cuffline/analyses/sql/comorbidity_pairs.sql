WITH held AS (SELECT *, count(*) OVER (PARTITION BY coddia) AS holders FROM patient_comorbidities)
SELECT a.coddia AS code_a, b.coddia AS code_b, count(*) AS patients,
       a.holders AS patients_a, b.holders AS patients_b,
       count(*) * (SELECT count(DISTINCT codigo_anonimizado) FROM silver_visits)
           / (a.holders * b.holders) AS lift,
       count(*) / (a.holders + b.holders - count(*)) AS jaccard
FROM held a JOIN held b ON a.codigo_anonimizado = b.codigo_anonimizado AND a.coddia < b.coddia
GROUP BY a.coddia, b.coddia, a.holders, b.holders
HAVING count(*) >= 3
