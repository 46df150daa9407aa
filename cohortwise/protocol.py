"""Study protocol constants: column roles, clinical limits and defaults shared by all jobs."""

KEY = "patient_id"
LABEL = "outcome_binary"  # 1 is the good outcome, so a patient's risk is 1 - p.
HAS_LABEL = f"{LABEL} IN (0, 1)"

SEED = 42
ALPHA = 0.05
DECISION_THRESHOLD = 0.5

COHORT_TYPES = {
    "age": "int",
    "sex": "string",
    "height_cm": "double",
    "weight_kg": "double",
    "sbp": "int",
    "dbp": "int",
    "hba1c": "double",
    "ldl": "double",
    "heart_rate": "int",
    "creatinine": "double",
    "smoking_status": "string",
    "exercise_freq": "double",
    "treatment_arm": "string",
    "outcome_binary": "int",
    "treatment_cost": "double",
    "downstream_cost": "double",
    "total_cost": "double",
}
COHORT_COLUMNS = tuple(COHORT_TYPES)

MEASURES = (
    "age",
    "height_cm",
    "weight_kg",
    "sbp",
    "dbp",
    "hba1c",
    "ldl",
    "heart_rate",
    "creatinine",
    "exercise_freq",
)
MEASURES_AND_COSTS = (*MEASURES, "treatment_cost", "downstream_cost")
CATEGORICALS = ("sex", "smoking_status", "treatment_arm")
ENGINEERED_FEATURES = (
    "bmi",
    "map_pressure",
    "pulse_pressure",
    "metabolic_score",
    "age_hba1c_interaction",
    "cvd_risk_score",
    "treatment_intensity_ratio",
    "exercise_deficit",
)
# Downstream and total cost are excluded from the model inputs to prevent target leakage.
RAW_INPUTS = (*MEASURES, "treatment_cost", *CATEGORICALS)
NUMERIC_MODEL_INPUTS = (*MEASURES, "treatment_cost", *ENGINEERED_FEATURES)
MODEL_INPUTS = (*NUMERIC_MODEL_INPUTS, *CATEGORICALS)
DRIFT_FEATURES = ("age", "weight_kg", "hba1c", "sbp", "ldl", "heart_rate")

SEXES = ("Male", "Female")
ARMS = ("Standard", "Enhanced", "Control")

# Clinically plausible ranges (bounds inclusive).
PLAUSIBLE_RANGES = {
    "age": (18, 100),
    "height_cm": (120, 220),
    "weight_kg": (30, 250),
    "sbp": (70, 250),
    "dbp": (40, 150),
    "hba1c": (3.5, 15),
    "ldl": (30, 400),
    "heart_rate": (35, 200),
    "creatinine": (0.3, 12),
}
DERIVED_RANGES = {"bmi": (15, 50), "pulse_pressure": (20, 100)}

# Age bands include both bounds; BMI bands include only the lower bound.
AGE_BANDS = {"Young": (18, 39), "Middle-aged": (40, 59), "Elderly": (60, 100)}
BMI_BANDS = {
    "Underweight": (0, 18.5),
    "Normal": (18.5, 25),
    "Overweight": (25, 30),
    "Obese": (30, 100),
}

# A value at or above its cut-off adds one point to the metabolic score.
METABOLIC_CUTOFFS = {"sbp": 130, "dbp": 85, "hba1c": 5.7, "ldl": 130, "bmi": 30}
