WITH subjects AS (SELECT patient_id AS id, * FROM patients JOIN split_members USING (patient_id)
    WHERE split_name = 'test')
SELECT id AS patient_id, term, term_value, coefficient * (term_value - avg(term_value) OVER (PARTITION BY term))
    AS attribution,
    sum(coefficient * term_value) OVER () / (SELECT count(*) FROM subjects) AS base_value
FROM $term_values
QUALIFY term != 'intercept'
