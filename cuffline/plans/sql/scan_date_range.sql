SELECT * FROM silver_visits WHERE fecha_atencion BETWEEN DATE '2023-03-15' AND DATE '2023-08-20'
