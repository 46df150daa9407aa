-- Every metric for each `unit` of the caller's `scored` rows.
SELECT unit, count(*) AS n,
    count(*) FILTER (y = 0 AND p < 0.5) AS tn, count(*) FILTER (y = 0 AND p >= 0.5) AS fp,
    count(*) FILTER (y = 1 AND p < 0.5) AS fn, count(*) FILTER (y = 1 AND p >= 0.5) AS tp,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (sum(y * midrank) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS auc_roc,
    CASE WHEN tn + fp > 0 THEN avg(precision_here) FILTER (y = 1) END AS auc_pr,
    avg((p - y) * (p - y)) AS brier, avg(abs(bin_gap)) AS ece
FROM (
    SELECT unit, p, outcome_binary AS y,
        (rank() OVER (PARTITION BY unit ORDER BY p) + count(*) OVER (PARTITION BY unit ORDER BY p)) / 2 AS midrank,
        avg(outcome_binary) OVER (PARTITION BY unit ORDER BY p DESC) AS precision_here,
        avg(outcome_binary - p) OVER (PARTITION BY unit, len([k FOR k IN range(1, 10) IF p > k / 10])) AS bin_gap
    FROM scored
)
GROUP BY unit
