SELECT * FROM (
    SELECT patient_id, feature, CASE WHEN min(value) OVER whole = max(value) OVER whole THEN 0 * value
        ELSE (value - avg(value) OVER whole) / stddev_pop(value) OVER whole END AS scaled
    FROM $patient_values WHERE is_measure WINDOW whole AS (PARTITION BY feature)
)
PIVOT (max(scaled) FOR feature IN ('age', 'height_cm', 'weight_kg', 'sbp', 'dbp', 'hba1c', 'ldl', 'heart_rate',
    'creatinine',
    'exercise_freq'))
