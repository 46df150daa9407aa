WITH levels AS (
    SELECT *, dense_rank() OVER (PARTITION BY feature ORDER BY level) AS place
    FROM (SELECT DISTINCT feature, level FROM patients UNPIVOT (level FOR feature IN (sex, smoking_status,
        treatment_arm)))
), cells AS (
    FROM (SELECT DISTINCT record_id, sex, smoking_status, treatment_arm FROM intake_records)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (sex, smoking_status, treatment_arm))
)
SELECT record_id,
    coalesce(list(if(value = level, 1, 0) ORDER BY feature, level) FILTER (place >= 1), []) AS all_levels,
    coalesce(list(if(value = level, 1, 0) ORDER BY feature, level) FILTER (place >= 2), []) AS drop_first,
    coalesce(list(feature || '_' || level ORDER BY feature) FILTER (value = level), []) AS active_names,
    (count(DISTINCT feature) FILTER (value IS NOT NULL) - len(active_names))::INT AS n_unseen
FROM cells LEFT JOIN levels USING (feature) GROUP BY record_id
