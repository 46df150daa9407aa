-- Each patient under each arm at its list price.
SELECT (patient_id, arm) AS id, p.treatment_arm AS current_arm,
    p.* REPLACE (arm AS treatment_arm, price AS treatment_cost)
FROM patients p, (VALUES ('Control', 1500), ('Standard', 5000), ('Enhanced', 12000)) t(arm, price)
