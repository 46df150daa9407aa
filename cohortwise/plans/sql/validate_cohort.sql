WITH figures AS (
    SELECT count(*)::DOUBLE AS row_count, avg(outcome_binary) AS outcome_rate,
        count(DISTINCT treatment_arm) FILTER (treatment_arm IN ('Standard', 'Enhanced', 'Control')) AS arms_present,
        count(*) - count(*) FILTER (outcome_binary IN (0, 1)) AS bad_outcome,
        count(*) - count(*) FILTER (sex IN ('Male', 'Female')) AS bad_sex,
        count(*) - count(*) FILTER (treatment_arm IN ('Standard', 'Enhanced', 'Control')) AS bad_arm,
        count(*) - count(*) FILTER (treatment_cost > 0) AS bad_treatment_cost,
        count(*) FILTER (age NOT BETWEEN 18 AND 100) AS bad_age, count(*) FILTER (sbp NOT BETWEEN 1 AND 299) AS bad_sbp,
        count(*) - count(DISTINCT patient_id) AS repeated_id,
        avg(outcome_binary) FILTER (treatment_arm = 'Standard') AS outcome_rate_Standard,
        avg(outcome_binary) FILTER (treatment_arm = 'Enhanced') AS outcome_rate_Enhanced,
        avg(outcome_binary) FILTER (treatment_arm = 'Control') AS outcome_rate_Control,
        17 * count(*) - (SELECT list_sum([*COLUMNS(*)])
            FROM (SELECT count(COLUMNS(* EXCLUDE (patient_id, site_id))) FROM patients))
            AS missing_cells,
        min(COLUMNS('^(age|sbp|dbp|hba1c|ldl|heart_rate|creatinine)')) AS "min_\1",
        max(COLUMNS('^(age|sbp|dbp|hba1c|ldl|heart_rate|creatinine)')) AS "max_\1"
    FROM patients
)
SELECT check_name, observed, CASE
    WHEN check_name = 'row_count' THEN observed > 0
    WHEN check_name = 'outcome_rate' THEN coalesce(observed BETWEEN 0.20 AND 0.45, false)
    WHEN check_name = 'arms_present' THEN observed = 3
    WHEN check_name LIKE 'bad%' OR check_name = 'repeated_id' THEN observed = 0 END AS passed
FROM figures UNPIVOT INCLUDE NULLS (observed FOR check_name IN (COLUMNS(*)))
