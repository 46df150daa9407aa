SELECT record_date, feature, count(*) AS n_records, count(*) - count(value) AS n_missing,
    count(*) FILTER (value < low_limit) AS n_below, count(*) FILTER (value > high_limit) AS n_above
FROM $record_values JOIN $plausible_ranges USING (feature)
GROUP BY record_date, feature
