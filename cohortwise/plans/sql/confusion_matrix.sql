WITH scored AS (SELECT model_name AS unit, * FROM $held_out)
SELECT unit AS model_name, n, tn, fp, fn, tp, "precision", recall, f1 FROM $metrics
