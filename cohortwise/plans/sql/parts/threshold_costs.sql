SELECT model_name, pct::INT AS threshold_pct,
    count(*) FILTER (outcome_binary = 0 AND p >= pct / 100) AS fp,
    count(*) FILTER (outcome_binary = 1 AND p < pct / 100) AS fn,
    7000 * fp + 33000 * fn AS cost,
    row_number() OVER (PARTITION BY model_name ORDER BY cost, pct) = 1 AS is_best
FROM $held_out, range(1, 100) t(pct)
GROUP BY model_name, pct
