WITH cells AS (
    SELECT *, list_position(['age', 'height_cm', 'weight_kg', 'sbp', 'dbp', 'hba1c', 'ldl', 'heart_rate', 'creatinine',
        'exercise_freq', 'treatment_cost', 'downstream_cost', 'outcome_binary'], feature) AS place
    FROM (SELECT patient_id, feature, value FROM $patient_values
        UNION ALL SELECT patient_id, 'outcome_binary', outcome_binary FROM patients)
), pairs AS (
    SELECT a.place, a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n,
        CASE WHEN count(DISTINCT a.value + 0 * b.value) > 1 AND count(DISTINCT b.value + 0 * a.value) > 1
            THEN corr(a.value, b.value) END AS r
    FROM cells a JOIN cells b ON a.patient_id = b.patient_id AND a.place < b.place GROUP BY ALL
)
SELECT * EXCLUDE (place), CASE WHEN feature_b = 'outcome_binary' AND r IS NOT NULL
    THEN row_number() OVER (PARTITION BY feature_b ORDER BY abs(r) DESC NULLS LAST, place)::INT END AS outcome_rank
FROM pairs
