WITH counts AS (SELECT model_name, p, sum(outcome_binary) AS good, sum(1 - outcome_binary) AS poor FROM $held_out
    GROUP BY ALL),
points AS (
    SELECT model_name, row_number() OVER downward AS point_no, p AS threshold,
        sum(poor) OVER downward / sum(poor) OVER whole AS fpr, sum(good) OVER downward / sum(good) OVER whole AS tpr
    FROM counts
    WINDOW whole AS (PARTITION BY model_name), downward AS (PARTITION BY model_name ORDER BY p DESC)
    QUALIFY sum(good) OVER whole > 0 AND sum(poor) OVER whole > 0
)
FROM points UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM points
