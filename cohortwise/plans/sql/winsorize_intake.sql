WITH cells AS (
    FROM (SELECT DISTINCT * REPLACE (age::DOUBLE AS age) FROM intake_records)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (age, height_cm, weight_kg, sbp, dbp, hba1c, ldl, heart_rate,
        creatinine,
        exercise_freq, treatment_cost))
), limits AS (SELECT feature, quantile_cont(value, 0.01) AS lo, quantile_cont(value, 0.99) AS hi FROM $patient_values
GROUP BY feature)
SELECT * FROM (
    SELECT record_id, feature, CASE WHEN value < lo THEN lo WHEN value > hi THEN hi ELSE value END AS clamped
    FROM cells LEFT JOIN limits USING (feature)
)
PIVOT (max(clamped) FOR feature IN ('age', 'height_cm', 'weight_kg', 'sbp', 'dbp', 'hba1c', 'ldl', 'heart_rate',
    'creatinine',
    'exercise_freq', 'treatment_cost'))
