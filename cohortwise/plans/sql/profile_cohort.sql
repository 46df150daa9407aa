WITH cells AS (
    SELECT feature, value FROM $patient_values
    UNION ALL SELECT 'total_cost', total_cost FROM patients
    UNION ALL SELECT 'outcome_binary', outcome_binary FROM patients
)
SELECT * FROM $description
