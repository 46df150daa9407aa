WITH valued AS (
    SELECT *, unnest([{dimension: 'Site', subgroup: site_id::VARCHAR}, {dimension: 'Age', subgroup: age_band},
        {dimension: 'Risk', subgroup: risk_quartile}]) AS unit
    FROM $valued_patients
)
SELECT unit.*, comparison, n_comparator, n_reference, delta_cost, delta_qaly, icer
FROM $arm_comparisons WHERE unit.subgroup IS NOT NULL
