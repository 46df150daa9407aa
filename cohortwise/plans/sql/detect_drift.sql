WITH samples AS (
    SELECT 0 AS unit, feature, value, false AS in_batch FROM $patient_values
    UNION ALL SELECT 0, feature, value, true FROM $record_values
)
SELECT * EXCLUDE (unit) FROM $drift_tests
