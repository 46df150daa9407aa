WITH subjects AS $offers, valued AS (SELECT 0 AS unit, * FROM $linear_scores)
SELECT * EXCLUDE (unit) FROM $arm_comparisons
