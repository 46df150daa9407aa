-- One row per distinct incoming record and checked measure, nulls included.
FROM (SELECT DISTINCT record_id, site_id, make_timestamp(epoch_us(recorded_at))::DATE AS record_date,
        age::DOUBLE AS age, height_cm, weight_kg, sbp, dbp, hba1c, ldl, heart_rate, creatinine FROM intake_records)
UNPIVOT INCLUDE NULLS (value FOR feature IN (age, height_cm, weight_kg, sbp, dbp, hba1c, ldl, heart_rate, creatinine))
