WITH subgroups AS (
    SELECT model_name, dimension, subgroup, threshold_pct / 100 AS threshold,
        coalesce(2 * count(*) FILTER (outcome_binary = 1 AND p >= threshold_pct / 100)
            / nullif(count(*) FILTER (outcome_binary = 1) + count(*) FILTER (p >= threshold_pct / 100), 0), 0) AS f1
    FROM $held_out_subgroups JOIN $threshold_costs USING (model_name)
    WHERE is_best AND dimension != 'Overall'
    GROUP BY model_name, dimension, subgroup, threshold_pct HAVING count(*) > 10
)
SELECT model_name, dimension, threshold, count(*)::INT AS n_groups, min(f1) AS min_f1, max(f1) AS max_f1,
    coalesce(100 * (max_f1 - min_f1) / nullif(max_f1, 0), 0) AS gap_pct, gap_pct <= 10 AS passed
FROM subgroups GROUP BY model_name, dimension, threshold HAVING count(*) >= 2
