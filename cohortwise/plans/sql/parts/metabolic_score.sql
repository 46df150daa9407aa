if(sbp >= 130, 1, 0) + if(dbp >= 85, 1, 0) + if(hba1c >= 5.7, 1, 0) + if(ldl >= 130, 1, 0)
+ if(height_cm > 0 AND round_even(weight_kg / ((height_cm / 100) * (height_cm / 100)) * 100, 0) >= 3000, 1, 0)
