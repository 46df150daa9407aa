SELECT feature, low::DOUBLE AS low_limit, high::DOUBLE AS high_limit
FROM (VALUES ('age', 18, 100), ('height_cm', 120, 220), ('weight_kg', 30, 250), ('sbp', 70, 250), ('dbp', 40, 150),
    ('hba1c', 3.5, 15), ('ldl', 30, 400), ('heart_rate', 35, 200), ('creatinine', 0.3, 12)) t(feature, low, high)
