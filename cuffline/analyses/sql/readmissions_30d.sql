WITH stays AS (
    SELECT codigo_anonimizado, fecha_atencion AS admission_date, max(dias_hosp) AS stay_days,
           fecha_atencion + max(dias_hosp) AS discharge_date
    FROM dated_cohort_visits
    WHERE dias_hosp BETWEEN 1 AND 365
    GROUP BY codigo_anonimizado, fecha_atencion
), followed AS (
    SELECT *, (SELECT min(later.admission_date) FROM stays later
               WHERE later.codigo_anonimizado = stays.codigo_anonimizado
                 AND later.admission_date > stays.discharge_date) AS next_admission_date
    FROM stays
)
SELECT *, (next_admission_date - discharge_date <= 30) IS TRUE AS readmitted FROM followed
