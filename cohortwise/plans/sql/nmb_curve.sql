SELECT treatment_arm, k::INT AS point_no, 200000 * k / 99 AS wtp,
    avg(200000 * k / 99 * qaly - treatment_cost - downstream) AS mean_nmb
FROM $valued_patients, range(100) t(k)
WHERE treatment_arm IN ('Enhanced', 'Standard', 'Control')
GROUP BY treatment_arm, k
