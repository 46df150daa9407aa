WITH subjects AS (
    SELECT patient_id AS id, split_name = 'train' AS is_baseline, * FROM patients JOIN split_members USING (patient_id)
)
SELECT patient_id, split_name, age, height_cm, weight_kg, sbp, dbp, hba1c, ldl, heart_rate, creatinine, exercise_freq,
    treatment_cost, e.* EXCLUDE (id, is_baseline), sex, smoking_status, treatment_arm, outcome_binary
FROM subjects JOIN $engineered e USING (id)
