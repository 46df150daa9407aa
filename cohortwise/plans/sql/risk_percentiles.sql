WITH moments AS (
    SELECT avg(COLUMNS('^(age|sbp|hba1c|bmi)\z')) AS "mean_\1",
        nullif(stddev_samp(COLUMNS('^(age|sbp|hba1c|bmi)\z')), 0) AS "sd_\1"
    FROM $patients_with_bmi
), risks AS (
    SELECT patient_id, site_id,
        coalesce((age - mean_age) / sd_age, 0) + coalesce((sbp - mean_sbp) / sd_sbp, 0)
        + coalesce((hba1c - mean_hba1c) / sd_hba1c, 0) + coalesce((bmi - mean_bmi) / sd_bmi, 0)
        + CASE smoking_status WHEN 'Former' THEN 0.5 WHEN 'Current' THEN 1 ELSE 0 END AS equal_weight_risk
    FROM $patients_with_bmi, moments
)
SELECT *, (rank() OVER cohort + count(*) OVER cohort) / 2 / count(*) OVER () AS cohort_percentile,
    (rank() OVER site + count(*) OVER site) / 2 / nullif(count(site_id) OVER (PARTITION BY site_id), 0)
        AS site_percentile
FROM risks
WINDOW cohort AS (ORDER BY equal_weight_risk), site AS (PARTITION BY site_id ORDER BY equal_weight_risk)
