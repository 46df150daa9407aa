WITH samples AS (
    SELECT site_id AS unit, feature, value, false AS in_batch FROM $patient_values
    UNION ALL SELECT site_id, feature, value, true FROM $record_values
)
SELECT * RENAME (unit AS site_id, alert AS site_alert) FROM $drift_tests WHERE unit IS NOT NULL
