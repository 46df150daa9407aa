SELECT model_name, count(*) AS n, avg((p < 0.5)::INT) AS high_risk_share, 100 * avg(treatment_cost) AS current_per_100,
    100 * avg(if(p < 0.5, 12000, 5000)) AS guided_per_100, current_per_100 - guided_per_100 AS savings_per_100,
    100 * savings_per_100 / nullif(current_per_100, 0) AS savings_pct
FROM $logged_scores WHERE treatment_cost IS NOT NULL GROUP BY model_name
