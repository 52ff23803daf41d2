SELECT kind, code, min(name) AS name FROM silver_catalogs GROUP BY ALL
