WITH fences AS (
    SELECT feature, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75,
        p25 - 1.5 * (p75 - p25) AS lower_fence, p75 + 1.5 * (p75 - p25) AS upper_fence
    FROM $patient_values WHERE is_measure GROUP BY feature
)
SELECT feature, lower_fence, upper_fence, count(*) FILTER (value < lower_fence - 1e-9 OR value > upper_fence + 1e-9)
    AS n_outliers,
    100 * n_outliers / count(*) AS outlier_pct
FROM $patient_values JOIN fences USING (feature) GROUP BY feature, lower_fence, upper_fence
