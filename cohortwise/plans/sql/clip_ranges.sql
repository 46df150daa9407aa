WITH cells AS (
    SELECT patient_id, feature, value, CASE WHEN value < low_limit THEN low_limit WHEN value > high_limit
        THEN high_limit ELSE value END AS clipped
    FROM $patient_values JOIN $plausible_ranges USING (feature)
)
SELECT patient_id, m['age']::INT AS age, m['height_cm'] AS height_cm, m['weight_kg'] AS weight_kg, m['sbp']::INT AS sbp,
    m['dbp']::INT AS dbp, m['hba1c'] AS hba1c, m['ldl'] AS ldl, m['heart_rate']::INT AS heart_rate,
    m['creatinine'] AS creatinine, n_clipped
FROM (SELECT patient_id, map_from_entries(list((feature, clipped))) AS m,
    count(*) FILTER (clipped != value)::INT AS n_clipped
    FROM cells GROUP BY patient_id)
