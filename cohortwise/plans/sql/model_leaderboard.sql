WITH scored AS (SELECT model_name AS unit, * FROM $held_out)
SELECT unit AS model_name, * EXCLUDE (unit, tn, fp, fn, tp), f1 >= 0.80 AS meets_target, ece < 0.05 AS well_calibrated,
    row_number() OVER (ORDER BY f1 DESC, unit) = 1 AS is_best
FROM $metrics
