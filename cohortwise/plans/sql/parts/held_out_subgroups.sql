-- Held-out scores, once for each audited subgroup they are in and once as 'Overall'.
FROM (
    SELECT model_name, p, outcome_binary, unnest(['Overall', 'Sex', 'Treatment', 'Age', 'BMI']) AS dimension,
        unnest(['All', CASE WHEN sex IN ('Male', 'Female') THEN sex END,
            CASE WHEN treatment_arm IN ('Standard', 'Enhanced', 'Control') THEN treatment_arm END,
            age_band, bmi_band]) AS subgroup
    FROM $held_out
) WHERE subgroup IS NOT NULL
