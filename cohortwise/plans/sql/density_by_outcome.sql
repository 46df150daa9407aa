WITH present AS (FROM $patient_values WHERE is_measure AND outcome_binary IN (0, 1) AND value IS NOT NULL),
grids AS (
    SELECT feature, outcome_binary, min(value) AS lo, max(value) - lo AS w,
        stddev_samp(value) * pow(count(*), -0.2) AS h
    FROM present GROUP BY feature, outcome_binary HAVING w > 0
), points AS (SELECT *, lo - w / 2 + k * 2 * w / 999 AS x FROM grids, range(1000) t(k)),
estimates AS (
    SELECT feature, outcome_binary, k::INT AS point_no, x,
        weighted_avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi())), n) AS estimate
    FROM points JOIN (SELECT feature, outcome_binary, value, count(*) AS n FROM present GROUP BY ALL)
        USING (feature, outcome_binary)
    GROUP BY feature, outcome_binary, k, x
)
SELECT * EXCLUDE (estimate), if(estimate < 1e-12, 0, estimate) AS density FROM estimates
