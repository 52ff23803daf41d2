SELECT destino_asegurado, count(*) AS visits, count(*) / sum(count(*)) OVER () AS share
FROM silver_visits
GROUP BY destino_asegurado
