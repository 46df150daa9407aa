WITH scored AS (SELECT struct_pack(model_name, dimension, subgroup) AS unit, * FROM $held_out_subgroups)
SELECT unit.*, n, f1, brier, ece, ece < 0.05 AS well_calibrated
FROM $metrics WHERE unit.dimension IN ('Sex', 'Treatment', 'Age') AND n > 20
