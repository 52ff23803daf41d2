SELECT DISTINCT * FROM silver_visits
