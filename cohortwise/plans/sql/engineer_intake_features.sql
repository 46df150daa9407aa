WITH subjects AS (
    SELECT patient_id AS id, true AS is_baseline, * FROM patients
    UNION ALL BY NAME SELECT DISTINCT record_id AS id, false AS is_baseline, * FROM intake_records
)
SELECT id AS record_id, * EXCLUDE (id, is_baseline) FROM $engineered WHERE NOT is_baseline
