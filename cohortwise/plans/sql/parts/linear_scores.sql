-- The caller's `subjects` with the saved linear model's probability.
FROM subjects
JOIN (SELECT id, 1 / (1 + exp(-sum(coefficient * term_value ORDER BY term))) AS p FROM $term_values GROUP BY id)
    USING (id)
