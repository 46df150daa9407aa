SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY p, patient_id)::INT AS risk_rank, site_name,
    patient_id,
    treatment_arm, p, 33000 * (1 - p) AS potential_saving
FROM $logged_scores LEFT JOIN sites USING (site_id)
WHERE model_name = 'logistic' AND site_id IS NOT NULL
QUALIFY risk_rank <= 10
