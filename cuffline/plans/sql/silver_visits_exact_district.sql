SELECT * EXCLUDE (fecha_corte) FROM exact_district_forms
