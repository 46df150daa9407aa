WITH ranked AS (
    SELECT *, count(p_value) OVER (PARTITION BY study_id) AS family_size,
        row_number() OVER (PARTITION BY study_id ORDER BY p_value NULLS LAST) AS place
    FROM (SELECT DISTINCT test_id, study_id, p_value FROM reported_tests)
)
SELECT * EXCLUDE (place),
    if(p_value IS NULL, NULL, least(1, family_size * p_value)) AS bonferroni_p,
    bonferroni_p <= 0.05 + 1e-12 AS bonferroni_reject,
    if(p_value IS NULL, NULL, least(1, min(family_size * p_value / place)
        OVER (PARTITION BY study_id ORDER BY place DESC))) AS bh_p,
    bh_p <= 0.05 + 1e-12 AS bh_reject
FROM ranked
