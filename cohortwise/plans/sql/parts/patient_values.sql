-- One row per patient and numeric column, nulls included.
SELECT patient_id, site_id, outcome_binary, feature, value, feature NOT LIKE '%cost' AS is_measure
FROM (SELECT patient_id, site_id, outcome_binary, age::DOUBLE AS age, height_cm, weight_kg, sbp, dbp, hba1c, ldl,
        heart_rate, creatinine, exercise_freq, treatment_cost, downstream_cost FROM patients)
UNPIVOT INCLUDE NULLS (value FOR feature IN (age, height_cm, weight_kg, sbp, dbp, hba1c, ldl, heart_rate,
    creatinine, exercise_freq, treatment_cost, downstream_cost))
