-- Pairs of arms within each `unit` of the caller's `valued` rows.
WITH arms AS (
    SELECT unit, treatment_arm AS arm, count(*) AS n, avg(treatment_cost + 2000 * p + 35000 * (1 - p)) AS cost,
        avg(0.85 * p + 0.45 * (1 - p)) AS qaly
    FROM valued GROUP BY ALL HAVING n >= 10
)
SELECT unit, a.arm || ' vs ' || b.arm AS comparison, a.n AS n_comparator, b.n AS n_reference,
    a.cost AS cost_comparator, b.cost AS cost_reference, a.cost - b.cost AS delta_cost,
    a.qaly AS qaly_comparator, b.qaly AS qaly_reference, a.qaly - b.qaly AS delta_qaly,
    CASE WHEN abs(delta_qaly) > 1e-6 THEN delta_cost / delta_qaly END AS icer,
    CASE WHEN icer IS NULL THEN 'Dominated/Inf' ELSE 'ok' END AS status
FROM arms a JOIN arms b USING (unit)
WHERE comparison IN ('Enhanced vs Control', 'Standard vs Control', 'Enhanced vs Standard')
