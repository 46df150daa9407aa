WITH classes AS (
    SELECT model_name, row_name, count(*) FILTER (outcome_binary = positive) AS support,
        count(*) FILTER ((p >= 0.5)::INT = positive) AS n_called,
        count(*) FILTER (outcome_binary = positive AND (p >= 0.5)::INT = positive) AS hits,
        coalesce(hits / nullif(n_called, 0), 0) AS "precision", coalesce(hits / nullif(support, 0), 0) AS recall,
        coalesce(2 * hits / nullif(support + n_called, 0), 0) AS f1,
        avg(((p >= 0.5)::INT = outcome_binary)::INT) AS accuracy
    FROM $held_out, (VALUES ('Poor', 0), ('Good', 1)) t(row_name, positive)
    GROUP BY model_name, row_name
)
SELECT * EXCLUDE (n_called, hits) FROM classes
UNION ALL
SELECT model_name, 'macro avg', sum(support)::BIGINT, avg("precision"), avg(recall), avg(f1), max(accuracy)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(support)::BIGINT, weighted_avg("precision", support),
    weighted_avg(recall, support),
    weighted_avg(f1, support), max(accuracy)
FROM classes GROUP BY model_name
