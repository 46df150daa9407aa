SELECT patient_id, modifier_pct,
    CASE treatment_arm WHEN 'Enhanced' THEN 12000 WHEN 'Standard' THEN 5000 ELSE 1500 END * (1 + modifier_pct / 100)
        AS price,
    0.85 * p + 0.45 * (1 - p) AS expected_qaly, price + 2000 * p + 35000 * (1 - p) AS expected_cost,
    50000 * expected_qaly - expected_cost AS nmb,
    nmb - max(nmb) FILTER (modifier_pct = 0) OVER (PARTITION BY patient_id) AS nmb_change
FROM $logged_scores, unnest([-50, -25, 0, 25, 50]) t(modifier_pct)
WHERE model_name = 'logistic'
