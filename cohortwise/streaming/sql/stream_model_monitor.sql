SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS score_date, count(*) AS n_scores,
    count(*) - count(p) AS n_failed, avg(p) AS mean_p,
    count(*) FILTER (y = 0 AND p < 0.5) AS tn, count(*) FILTER (y = 0 AND p >= 0.5) AS fp,
    count(*) FILTER (y = 1 AND p < 0.5) AS fn, count(*) FILTER (y = 1 AND p >= 0.5) AS tp,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, avg((p - y) * (p - y)) AS brier
FROM (SELECT DISTINCT * FROM predictions)
LEFT JOIN (SELECT patient_id, outcome_binary AS y FROM patients WHERE outcome_binary IN (0, 1)) USING (patient_id)
GROUP BY model_name, score_date
