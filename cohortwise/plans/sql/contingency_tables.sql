WITH cells AS (
    UNPIVOT (SELECT outcome_binary, treatment_arm, smoking_status, $metabolic_score::VARCHAR AS metabolic_score
        FROM patients WHERE outcome_binary IN (0, 1))
    ON treatment_arm, smoking_status, metabolic_score INTO NAME feature VALUE category
)
SELECT feature, category, outcome_binary, coalesce(n, 0) AS observed, in_category * in_outcome / total AS expected
FROM (SELECT feature, count(*) AS total FROM cells GROUP BY ALL)
JOIN (SELECT feature, category, count(*) AS in_category FROM cells GROUP BY ALL) USING (feature)
JOIN (SELECT feature, outcome_binary, count(*) AS in_outcome FROM cells GROUP BY ALL) USING (feature)
LEFT JOIN (SELECT feature, category, outcome_binary, count(*) AS n FROM cells GROUP BY ALL)
    USING (feature, category, outcome_binary)
