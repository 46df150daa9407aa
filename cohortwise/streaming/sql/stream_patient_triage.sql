WITH subjects AS (
    SELECT patient_id AS id, * FROM intake_records
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY recorded_at DESC, record_id DESC) = 1
)
SELECT patient_id, record_id, site_id, p, $metabolic_score AS metabolic_score, p < 0.40 AS offer_enhanced,
    metabolic_score >= 3 AS needs_review
FROM $linear_scores
