-- Patients with their unrounded BMI and their age and BMI bands.
SELECT *,
    CASE WHEN height_cm > 0 THEN weight_kg / ((height_cm / 100) * (height_cm / 100)) END AS bmi,
    CASE WHEN age BETWEEN 18 AND 39 THEN 'Young' WHEN age BETWEEN 40 AND 59 THEN 'Middle-aged'
        WHEN age BETWEEN 60 AND 100 THEN 'Elderly' END AS age_band,
    CASE WHEN bmi < 0 THEN NULL WHEN bmi < 18.5 THEN 'Underweight' WHEN bmi < 25 THEN 'Normal'
        WHEN bmi < 30 THEN 'Overweight' WHEN bmi < 100 THEN 'Obese' END AS bmi_band
FROM patients
