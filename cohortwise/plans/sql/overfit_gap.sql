WITH scored AS (
    SELECT struct_pack(model_name, split_name) AS unit, * FROM $logged_scores JOIN split_members USING (patient_id)
    WHERE outcome_binary IN (0, 1) AND split_name IN ('train', 'test')
)
SELECT unit.model_name,
    max(f1) FILTER (unit.split_name = 'train') AS train_f1, max(f1) FILTER (unit.split_name = 'test') AS test_f1,
    train_f1 - test_f1 AS f1_drop,
    max(auc_roc) FILTER (unit.split_name = 'train') AS train_auc,
    max(auc_roc) FILTER (unit.split_name = 'test') AS test_auc,
    train_auc - test_auc AS auc_drop, f1_drop > 0.05 AS overfit
FROM $metrics GROUP BY unit.model_name
