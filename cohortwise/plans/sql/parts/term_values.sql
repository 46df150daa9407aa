-- The saved linear model's term values for each row of the caller's `subjects`, by their `id`.
SELECT id, term, coefficient, (least(greatest(coalesce(given, fill_value), low_limit), high_limit) - center) / spread
    AS term_value
FROM (
    SELECT id, t.*, CASE input_name
        WHEN '' THEN 1 WHEN 'age' THEN age WHEN 'height_cm' THEN height_cm WHEN 'weight_kg' THEN weight_kg
        WHEN 'sbp' THEN sbp WHEN 'dbp' THEN dbp WHEN 'hba1c' THEN hba1c WHEN 'ldl' THEN ldl
        WHEN 'heart_rate' THEN heart_rate WHEN 'creatinine' THEN creatinine WHEN 'exercise_freq' THEN exercise_freq
        WHEN 'treatment_cost' THEN treatment_cost
        WHEN 'bmi' THEN CASE WHEN height_cm > 0 THEN weight_kg / ((height_cm / 100) * (height_cm / 100)) END
        WHEN 'sex' THEN (sex = category)::INT WHEN 'smoking_status' THEN (smoking_status = category)::INT
        WHEN 'treatment_arm' THEN (treatment_arm = category)::INT END AS given
    FROM subjects, linear_terms t
)
