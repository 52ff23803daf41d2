SELECT * FROM gold_latest_visit ORDER BY codigo_anonimizado NULLS FIRST LIMIT 5
