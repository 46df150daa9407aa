WITH fills AS (
    SELECT median(ldl) AS ldl, median(exercise_freq) AS exercise_freq,
        (SELECT sex FROM patients GROUP BY 1 ORDER BY count(sex) DESC, 1 LIMIT 1) AS sex,
        (SELECT smoking_status FROM patients GROUP BY 1 ORDER BY count(smoking_status) DESC, 1 LIMIT 1)
            AS smoking_status,
        (SELECT treatment_arm FROM patients GROUP BY 1 ORDER BY count(treatment_arm) DESC, 1 LIMIT 1) AS treatment_arm
    FROM patients
)
SELECT patient_id, coalesce(p.ldl, f.ldl) AS ldl, coalesce(p.exercise_freq, f.exercise_freq) AS exercise_freq,
    coalesce(p.sex, f.sex) AS sex, coalesce(p.smoking_status, f.smoking_status) AS smoking_status,
    coalesce(p.treatment_arm, f.treatment_arm) AS treatment_arm,
    (p.ldl IS NULL AND f.ldl IS NOT NULL)::INT + (p.exercise_freq IS NULL AND f.exercise_freq IS NOT NULL)::INT
        + (p.sex IS NULL AND f.sex IS NOT NULL)::INT + (p.smoking_status IS NULL AND f.smoking_status IS NOT NULL)::INT
        + (p.treatment_arm IS NULL AND f.treatment_arm IS NOT NULL)::INT AS n_filled
FROM patients p, fills f
