-- Patients with a treatment cost and a logistic score, and what that score is worth.
SELECT *, 2000 * p + 35000 * (1 - p) AS downstream, 0.85 * p + 0.45 * (1 - p) AS qaly,
    50000 * qaly - treatment_cost - downstream AS nmb,
    CASE WHEN 1 - p <= quantile_cont(1 - p, 0.25) OVER () THEN 'Low Risk Q1'
        WHEN 1 - p <= quantile_cont(1 - p, 0.5) OVER () THEN 'Q2'
        WHEN 1 - p <= quantile_cont(1 - p, 0.75) OVER () THEN 'Q3' ELSE 'High Risk Q4' END AS risk_quartile
FROM $logged_scores WHERE model_name = 'logistic' AND treatment_cost IS NOT NULL
