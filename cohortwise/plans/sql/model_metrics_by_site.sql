WITH scored AS (
    SELECT struct_pack(model_name, site_id := asking_site) AS unit, * FROM $held_out WHERE asking_site IS NOT NULL
    UNION ALL
    SELECT struct_pack(model_name, site_id := NULL::BIGINT), * FROM $held_out
)
SELECT unit.*, site_name, n, f1, auc_roc, brier,
    max(f1) FILTER (unit.site_id IS NULL) OVER (PARTITION BY unit.model_name) - f1 AS f1_gap, f1_gap > 0.10 AS disparity
FROM $metrics LEFT JOIN sites ON sites.site_id = unit.site_id
QUALIFY unit.site_id IS NOT NULL AND n > 10
