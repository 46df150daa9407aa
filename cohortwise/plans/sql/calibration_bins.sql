SELECT model_name, (1 + len([k FOR k IN range(1, 10) IF p > k / 10]))::INT AS bin_no, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS share, avg(p) AS mean_p,
    avg(outcome_binary) AS observed_rate
FROM $held_out GROUP BY model_name, bin_no
