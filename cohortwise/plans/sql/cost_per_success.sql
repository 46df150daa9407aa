SELECT treatment_arm, count(*) AS total_patients, count(*) FILTER (outcome_binary = 1) AS successes,
    100 * successes / total_patients AS success_pct, coalesce(sum(treatment_cost), 0) AS treatment_spend,
    treatment_spend / greatest(successes, 1) AS cost_per_success
FROM patients WHERE treatment_arm IS NOT NULL GROUP BY treatment_arm
