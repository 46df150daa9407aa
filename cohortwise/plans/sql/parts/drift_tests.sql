-- The Kolmogorov-Smirnov test per `unit` and feature of the caller's `samples`.
SELECT *, coalesce(p_value < 0.05, false) AS drifted, bool_or(drifted) OVER (PARTITION BY unit) AS alert
FROM (
    SELECT * EXCLUDE (x), CASE WHEN x < 0.1 THEN 1 WHEN x > 18.594 THEN 0
        ELSE list_sum([2 * pow(-1, k - 1) * exp(-2 * k * k * x * x) FOR k IN range(1, 100)]) END AS p_value
    FROM (
        SELECT unit, feature, count(a) AS n_baseline, count(b) AS n_batch, max(gap) AS ks_statistic,
            ks_statistic * sqrt(n_baseline * n_batch / nullif(n_baseline + n_batch, 0)) AS x
        FROM (
            SELECT *, abs(count(a) OVER so_far / nullif(count(a) OVER whole, 0)
                - count(b) OVER so_far / nullif(count(b) OVER whole, 0)) AS gap
            FROM (SELECT *, if(in_batch, NULL, value) AS a, if(in_batch, value, NULL) AS b FROM samples)
            WHERE feature IN ('age', 'weight_kg', 'hba1c', 'sbp', 'ldl', 'heart_rate')
            WINDOW whole AS (PARTITION BY unit, feature), so_far AS (PARTITION BY unit, feature ORDER BY value)
        )
        GROUP BY unit, feature HAVING bool_or(in_batch)
    )
)
