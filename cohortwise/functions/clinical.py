"""SQL expressions for clinical measures derived from a single patient row."""

from cohortwise.functions.expressions import (
    count_true,
    literal,
    null_unless_in,
    rounded,
)
from cohortwise.protocol import AGE_BANDS, ARMS, BMI_BANDS, METABOLIC_CUTOFFS, SEXES


def unrounded_bmi(weight_kg: str = "weight_kg", height_cm: str = "height_cm") -> str:
    """Return the unrounded body mass index, or null unless the height is positive."""
    return f"IF({height_cm} > 0, try_divide({weight_kg}, ({height_cm} / 100) * ({height_cm} / 100)), NULL)"


def bmi(weight_kg: str = "weight_kg", height_cm: str = "height_cm") -> str:
    """Return the body mass index rounded to two decimals, as used by the engineered features."""
    return rounded(unrounded_bmi(weight_kg, height_cm), 2)


def pulse_pressure(sbp: str = "sbp", dbp: str = "dbp") -> str:
    return f"try_subtract({sbp}, {dbp})"


def mean_arterial_pressure(sbp: str = "sbp", dbp: str = "dbp") -> str:
    return rounded(f"{dbp} + (double({sbp}) - {dbp}) / 3", 2)


def metabolic_score(body_mass_index: str = bmi()) -> str:
    """Count how many of the five metabolic cut-offs are met. A null measure counts as not met."""
    return count_true(
        f"{body_mass_index if measure == 'bmi' else measure} >= {literal(cutoff)}"
        for measure, cutoff in METABOLIC_CUTOFFS.items()
    )


def band(value: str, bands: dict[str, tuple[float, float]], include_upper: bool) -> str:
    """Return the name of the band containing the value, or null if there is none."""
    upper_op = "<=" if include_upper else "<"
    cases = " ".join(
        f"WHEN {value} >= {literal(low)} AND {value} {upper_op} {literal(high)} THEN {literal(name)}"
        for name, (low, high) in bands.items()
    )
    return f"CASE {cases} END"


def age_band(age: str = "age") -> str:
    return band(age, AGE_BANDS, include_upper=True)


def bmi_band(body_mass_index: str = unrounded_bmi()) -> str:
    return band(body_mass_index, BMI_BANDS, include_upper=False)


def audited_subgroups() -> dict[str, str]:
    """Map each model audit dimension to the expression that assigns a patient's subgroup."""
    return {
        "Sex": null_unless_in("sex", SEXES),
        "Treatment": null_unless_in("treatment_arm", ARMS),
        "Age": age_band(),
        "BMI": bmi_band(),
    }
