WITH means AS (
    WITH subjects AS (SELECT patient_id AS id, * FROM patients)
    SELECT term, avg(term_value) AS mean FROM $term_values WHERE term != 'intercept' GROUP BY term
), subjects AS (
    SELECT DISTINCT record_id AS id,
        * REPLACE (CASE treatment_arm WHEN 'Enhanced' THEN 12000 WHEN 'Standard' THEN 5000 ELSE 1500 END::DOUBLE
            AS treatment_cost)
    FROM intake_records
), strongest AS (
    SELECT id, first(term ORDER BY abs(coefficient * (term_value - mean)) DESC, term) AS top_driver
    FROM $term_values JOIN means USING (term) GROUP BY id
)
SELECT record_id, patient_id, treatment_cost AS list_price, p, if(p >= 0.5, 'Good Outcome', 'Poor Outcome') AS decision,
    top_driver,
    0.85 * p + 0.45 * (1 - p) AS expected_qaly, treatment_cost + 2000 * p + 35000 * (1 - p) AS expected_cost,
    50000 * expected_qaly - expected_cost AS nmb
FROM $linear_scores LEFT JOIN strongest USING (id)
