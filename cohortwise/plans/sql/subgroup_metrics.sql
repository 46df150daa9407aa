WITH scored AS (SELECT struct_pack(model_name, dimension, subgroup) AS unit, * FROM $held_out_subgroups)
SELECT unit.*, n, "precision", recall, f1, auc_roc, auc_pr, brier,
    max(f1) FILTER (unit.dimension = 'Overall') OVER (PARTITION BY unit.model_name) - f1 AS f1_gap,
    f1_gap > 0.10 AS disparity
FROM $metrics
QUALIFY unit.dimension != 'Overall' AND n > 10
