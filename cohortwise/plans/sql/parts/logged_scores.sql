-- Each successful score once, with its patient.
FROM (SELECT DISTINCT patient_id, model_name, site_id AS asking_site, p FROM predictions WHERE p IS NOT NULL)
JOIN $patients_with_bmi USING (patient_id)
