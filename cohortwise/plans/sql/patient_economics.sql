SELECT patient_id, downstream AS expected_downstream, qaly AS expected_qaly, 33000 * (1 - p) AS potential_saving, nmb,
    risk_quartile
FROM $valued_patients
