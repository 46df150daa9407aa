WITH subjects AS (SELECT patient_id AS id, true AS is_baseline, * FROM patients)
SELECT id AS patient_id, * EXCLUDE (id, is_baseline) FROM $engineered
