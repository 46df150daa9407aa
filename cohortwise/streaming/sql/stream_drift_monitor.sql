WITH batch AS (SELECT date_trunc('week', record_date)::DATE AS unit, feature, value FROM $record_values),
samples AS (
    SELECT *, true AS in_batch FROM batch
    UNION ALL SELECT unit, feature, value, false FROM $patient_values, (SELECT DISTINCT unit FROM batch)
)
SELECT * RENAME (unit AS week_start) FROM $drift_tests
