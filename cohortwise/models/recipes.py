"""NumPy preprocessing, fitted for many fits in shared passes and applied on the fly in every training pass.

A ``PreprocessingRecipe`` applies the same transformations to a block of rows that its ``Preprocessor`` applies to a
DataFrame. The raw cohort is therefore stored only once, even though each fold, training fraction and ablation has its
own preprocessing.
"""

from typing import NamedTuple, Self

import numpy as np

from cohortwise.functions import clinical
from cohortwise.functions.expressions import lookup
from cohortwise.models.examples import Vectors
from cohortwise.operators.features import (
    RECOMMENDED_EXERCISE_DAYS,
    CVD_SMOKING,
    CVD_WEIGHTS,
    HEALTHY_BMI,
    ZScoreParams,
)
from cohortwise.operators.imputation import impute_missing
from cohortwise.protocol import MEASURES, NUMERIC_MODEL_INPUTS

# SQL expressions for the features that need no fitted statistics. The basic preset stores only the measures.
STORED_NUMERIC_EXPRS = {name: name for name in (*MEASURES, "treatment_cost")} | {
    "bmi": clinical.bmi(),
    "map_pressure": clinical.mean_arterial_pressure(),
    "pulse_pressure": clinical.pulse_pressure(),
    "metabolic_score": clinical.metabolic_score(),
    "smoking": lookup("smoking_status", CVD_SMOKING),
}
_RISK_DECIMALS = 4
# Risk scores are weighted means of z-scores, so nearly all are within this many steps of 10**-_RISK_DECIMALS from 0.
_MAX_LOOKUP_STEPS = 30_000


class FeatureEngineeringStats(NamedTuple):
    """Fitted statistics of a ``FeatureEngineer``. ``ranks`` holds the percentile ranks of the ascending risk ``scores``."""

    medians: dict[str, float | None]
    scales: ZScoreParams | None = None
    scores: np.ndarray | None = None
    ranks: np.ndarray | None = None

    def inputs(self, raw_values: np.ndarray) -> dict[str, np.ndarray]:
        """Return the raw columns by name, plus a median-imputed ``filled_<name>`` for each column in ``medians``."""
        columns = dict(
            zip(STORED_NUMERIC_EXPRS, np.ascontiguousarray(raw_values.T), strict=True)
        )
        for name, median in self.medians.items():
            columns[f"filled_{name}"] = np.where(
                np.isnan(columns[name]), np.array(median, float), columns[name]
            )
        return columns

    def risk_scores(self, inputs: dict[str, np.ndarray]) -> np.ndarray:
        terms = {name: self._z(name, inputs) for name in self.scales} | {
            "smoking": inputs["smoking"]
        }
        return sum(weight * terms[name] for name, weight in CVD_WEIGHTS.items()).round(
            _RISK_DECIMALS
        )

    def with_score_counts(self, scores: np.ndarray, counts: np.ndarray) -> Self:
        return self._replace(
            scores=scores, ranks=(counts.cumsum() - (counts - 1) / 2) / counts.sum()
        )

    def percentiles(self, risks: np.ndarray) -> np.ndarray:
        """Return the percentile rank of the highest fitted score at or below each risk score.

        Uses a lookup table, falling back to binary search only for values outside its range.
        """
        ranks = np.append(0, self.ranks)
        max_steps = min(_MAX_LOOKUP_STEPS, 2 * len(risks))
        bin_starts = (
            np.rint(self.scores * 10**_RISK_DECIMALS)
            .clip(-max_steps, max_steps + 1)
            .astype(np.intp)
        )
        lookup_table = ranks.repeat(
            np.diff(bin_starts, prepend=-max_steps, append=max_steps + 1)
        )
        steps = np.rint(risks * 10**_RISK_DECIMALS)
        out_of_range = np.flatnonzero(~(np.abs(steps) <= max_steps))
        steps[out_of_range] = 0
        result = lookup_table.take(steps.astype(np.intp) + max_steps)
        result[out_of_range] = (
            ranks[np.searchsorted(self.scores, risks[out_of_range], "right")]
            + 0 * risks[out_of_range]
        )
        return result

    def model_numbers(self, raw_values: np.ndarray) -> np.ndarray:
        columns = self.inputs(raw_values)
        risks = self.risk_scores(columns)
        deficit_days = np.maximum(
            RECOMMENDED_EXERCISE_DAYS - columns["filled_exercise_freq"], 0
        )
        columns |= {
            "age_hba1c_interaction": (
                self._z("age", columns) * self._z("hba1c", columns)
            ).round(4),
            "cvd_risk_score": risks,
            "treatment_intensity_ratio": (
                columns["treatment_cost"] / (1 + self.percentiles(risks))
            ).round(2),
            "exercise_deficit": (deficit_days * (columns["bmi"] / HEALTHY_BMI)).round(
                2
            ),
        }
        return np.array([columns[name] for name in NUMERIC_MODEL_INPUTS]).T

    def _z(self, name: str, inputs: dict[str, np.ndarray]) -> np.ndarray:
        mean, stddev = np.array(self.scales[name], float)
        return (inputs[name] - mean) / stddev


class PreprocessingRecipe(NamedTuple):
    """Preprocessing parameters for one fit. Stages that are unused or not yet fitted are None and are skipped.

    ``indicators`` maps each stored category level to its one-hot index, or to -1 if it has none.
    """

    indicators: np.ndarray
    blanked: int | None = None
    engineering: FeatureEngineeringStats | None = None
    imputation: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None
    limits: np.ndarray | None = None
    scaling: np.ndarray | None = None

    def numbers(self, raw_values: np.ndarray) -> np.ndarray:
        features = (
            self.engineering.model_numbers(raw_values)
            if self.engineering
            else raw_values.copy()
        )
        if self.blanked is not None:
            features[:, self.blanked] = np.nan
        if self.imputation:
            incomplete_rows = np.flatnonzero(
                np.isnan(features)[:, ~np.isnan(self.imputation[0])].any(axis=1)
            )
            features[incomplete_rows] = impute_missing(
                features[incomplete_rows], *self.imputation
            )
        if self.limits is not None:
            features.clip(*self.limits.T, out=features)
        if self.scaling is not None:
            features -= self.scaling[:, 0]
            features /= self.scaling[:, 1]
            np.copyto(features, 0, where=np.isnan(features))
        return features

    def vectors(self, raw_values: np.ndarray, levels: np.ndarray) -> Vectors:
        return Vectors.of(self.numbers(raw_values), self.indicators[levels])
