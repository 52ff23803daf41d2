SELECT codigo_serv_prestacional, nivel_eess,
       count(*) AS visits,
       count(*) FILTER (dias_hosp > 0) AS admissions,
       coalesce(sum(dias_hosp) FILTER (dias_hosp > 0), 0)::BIGINT AS total_days,
       avg(dias_hosp) FILTER (dias_hosp > 0) AS mean_days,
       max(dias_hosp) FILTER (dias_hosp > 0) AS longest_stay
FROM silver_visits
GROUP BY ALL
