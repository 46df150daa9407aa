WITH subjects AS (SELECT patient_id AS id, true AS is_baseline, * FROM patients),
cells AS (FROM $engineered UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id, is_baseline)))))
SELECT * FROM $description
