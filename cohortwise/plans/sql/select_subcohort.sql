SELECT patient_id, treatment_arm, outcome_binary, age_band, bmi_band
FROM $patients_with_bmi
WHERE treatment_arm IN ('Enhanced', 'Control') AND age BETWEEN 18 AND 100 AND outcome_binary IS NOT NULL
    AND patient_id NOT IN (SELECT patient_id FROM $patient_values WHERE value IS NULL)
