WITH subjects AS (SELECT patient_id AS id, * FROM patients JOIN split_members USING (patient_id)
    WHERE outcome_binary IN (0, 1)),
scored AS (SELECT split_name AS unit, * FROM $linear_scores)
SELECT unit AS split_name, * EXCLUDE (unit),
    max(f1) FILTER (unit = 'train') OVER () - max(f1) FILTER (unit = 'test') OVER () > 0.05 AS overfit
FROM $metrics
