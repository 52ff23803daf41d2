SELECT * EXCLUDE (run) FROM patient_days_by_run WHERE run = 2
