SELECT parameter, scenario, (base * factor)::DOUBLE AS parameter_value,
    avg(v.nmb + base * (factor - 1) * slope) AS nmb, avg(base * (factor - 1) * slope) AS nmb_change,
    abs(avg(base * slope)) AS swing
FROM $valued_patients v,
    (VALUES ('Low (-50%)', 0.5), ('High (+50%)', 1.5)) s(scenario, factor),
    (VALUES ('cost_good_outcome', 2000, -p), ('cost_bad_outcome', 35000, p - 1),
        ('qaly_good_outcome', 0.85, 50000 * p), ('qaly_bad_outcome', 0.45, 50000 * (1 - p)),
        ('treatment_cost_standard', 5000, 0), ('treatment_cost_enhanced', 12000, 0)) t(parameter, base, slope)
GROUP BY parameter, scenario, parameter_value
