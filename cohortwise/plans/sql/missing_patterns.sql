WITH gaps AS (
    SELECT [age IS NULL, sex IS NULL, height_cm IS NULL, weight_kg IS NULL, sbp IS NULL, dbp IS NULL, hba1c IS NULL,
        ldl IS NULL,
            heart_rate IS NULL, creatinine IS NULL, smoking_status IS NULL, exercise_freq IS NULL,
            treatment_arm IS NULL,
            outcome_binary IS NULL, treatment_cost IS NULL, downstream_cost IS NULL, total_cost IS NULL] AS gap,
        ['age', 'sex', 'height_cm', 'weight_kg', 'sbp', 'dbp', 'hba1c', 'ldl', 'heart_rate', 'creatinine',
            'smoking_status',
            'exercise_freq', 'treatment_arm', 'outcome_binary', 'treatment_cost', 'downstream_cost', 'total_cost']
                AS features
    FROM patients
)
SELECT array_to_string(gap::INT[], '') AS pattern, coalesce(array_to_string(list_where(features, gap), ','), '')
    AS missing_columns,
    count(*) AS n_patients, count(*) / (SELECT count(*) FROM patients) AS share
FROM gaps GROUP BY gap, features
