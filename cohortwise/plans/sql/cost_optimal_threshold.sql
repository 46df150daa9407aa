SELECT * FROM $threshold_costs
