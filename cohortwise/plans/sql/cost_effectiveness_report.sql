WITH subjects AS (SELECT patient_id AS id, * FROM patients WHERE treatment_cost IS NOT NULL),
valued AS (SELECT 0 AS unit, * FROM $linear_scores)
SELECT * EXCLUDE (unit) FROM $arm_comparisons
