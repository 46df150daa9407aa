SELECT patient_id, if(patient_id IN (SELECT patient_id FROM patients), 'updated', 'inserted') AS action,
    * EXCLUDE (patient_id, recorded_at, received_at)
FROM intake_records
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY recorded_at DESC, record_id DESC) = 1
UNION ALL
SELECT patient_id, 'kept', NULL, * EXCLUDE (patient_id) FROM patients ANTI JOIN intake_records USING (patient_id)
