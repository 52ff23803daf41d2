SELECT nivel_eess, fecha_atencion + day::INT AS census_date,
       count(*) FILTER (day = 0) AS admissions,
       count(*) FILTER (day = dias_hosp) AS discharges,
       count(*) FILTER (day < dias_hosp) AS occupied_beds
FROM (SELECT *, unnest(generate_series(0, dias_hosp)) AS day
      FROM stream_visit_upsert
      WHERE fecha_atencion IS NOT NULL AND dias_hosp BETWEEN 1 AND 365)
GROUP BY ALL
