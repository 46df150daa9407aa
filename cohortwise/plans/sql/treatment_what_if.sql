WITH subjects AS $offers
SELECT patient_id, treatment_arm AS offered_arm, p,
    50000 * (0.85 * p + 0.45 * (1 - p)) - treatment_cost - (2000 * p + 35000 * (1 - p)) AS nmb,
    row_number() OVER (PARTITION BY patient_id ORDER BY nmb DESC, treatment_cost) = 1 AS is_best,
    current_arm IS NOT DISTINCT FROM treatment_arm AS is_current
FROM $linear_scores
