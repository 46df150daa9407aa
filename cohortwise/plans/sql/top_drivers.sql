WITH subjects AS (SELECT patient_id AS id, * FROM patients)
SELECT id AS patient_id, row_number() OVER (PARTITION BY id ORDER BY abs(attribution) DESC, term)::INT AS driver_rank,
    term, attribution
FROM (SELECT *, coefficient * (term_value - avg(term_value) OVER (PARTITION BY term)) AS attribution FROM $term_values)
WHERE term != 'intercept'
QUALIFY driver_rank <= 10
