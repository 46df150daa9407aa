SELECT feature, outcome_binary, count(*) AS n, min(value) AS minimum, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS maximum
FROM $patient_values WHERE is_measure AND outcome_binary IN (0, 1) AND value IS NOT NULL
GROUP BY feature, outcome_binary
