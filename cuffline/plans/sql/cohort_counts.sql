SELECT count(*) AS raw_rows,
       count(*) FILTER (departamento = 'LIMA') AS department_rows,
       count(*) FILTER (in_cohort) AS cohort_rows,
       count(*) FILTER (in_cohort AND lower(distrito) = 'san juan de miraflores')
           AS exact_district_rows
FROM typed_visit_forms
