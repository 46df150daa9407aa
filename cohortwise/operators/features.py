"""Feature engineering: the eight derived clinical features and the equal-weight cardiovascular risk score."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions import clinical
from cohortwise.functions.expressions import lookup, number, rounded
from cohortwise.operators.cleaning import MedianModeImputer
from cohortwise.operators.frames import derive_columns, project, summarize
from cohortwise.operators.ordering import PERCENTILE_EXPR, OrderedRows
from cohortwise.operators.ranges import RangeTable
from cohortwise.operators.stage import Moments, Stage, compute_column_moments
from cohortwise.protocol import ENGINEERED_FEATURES
from cohortwise.sources.storage import (
    checkpoint,
    read_json,
    recover_table,
    replace_table,
    write_json,
)

# Weights of the z-scores and the smoking level in the composite cardiovascular risk score.
CVD_WEIGHTS = {
    "age": 0.20,
    "sbp": 0.25,
    "filled_ldl": 0.15,
    "smoking": 0.20,
    "bmi": 0.10,
    "hba1c": 0.10,
}
CVD_SMOKING = {"Never": 0.0, "Former": 0.4, "Current": 1.0}
EQUAL_WEIGHT_SMOKING = {"Former": 0.5, "Current": 1.0}
RECOMMENDED_EXERCISE_DAYS = 3
HEALTHY_BMI = 25
MEDIAN_IMPUTED_COLUMNS = ["ldl", "exercise_freq"]
STANDARDIZED_COLUMNS = [name for name in CVD_WEIGHTS if name != "smoking"]

_RANKS_SCHEMA = "low double, high double, risk_rank double"

# Maps each standardized column to [mean, sample standard deviation]. A standard deviation of 0 is stored as None.
ZScoreParams = dict[str, list[float | None]]


@dataclass(frozen=True)
class FeatureEngineer(Stage):
    """Derives the eight features from statistics fitted on a baseline, so it can transform even a single record.

    ``treatment_intensity_ratio`` needs a patient's risk percentile. The baseline risk score distribution is
    stored as a range lookup table, where a score gets the percentile of the nearest baseline score at or below it.
    """

    medians: dict[str, float | None]
    scales: ZScoreParams
    score_ranks: RangeTable

    @classmethod
    def fit(cls, rows: DataFrame) -> Self:
        medians = MedianModeImputer.fit(rows, MEDIAN_IMPUTED_COLUMNS).medians
        inputs_df = _with_risk_inputs(rows, medians)
        z_score_params = get_z_score_params(
            compute_column_moments(inputs_df, STANDARDIZED_COLUMNS)
        )
        score_counts_df = summarize(
            project(inputs_df, low=_risk_score_expr(z_score_params)),
            ["low"],
            n="count(low)",
        ).where("n > 0")
        ranks = OrderedRows.by_value(score_counts_df, [], "low").running_sums(n="n")
        ranks = ranks.running_min("high", "low", descending=True, inclusive=False).rows
        return cls(
            medians,
            z_score_params,
            _build_rank_table(
                checkpoint(project(ranks, "low", "high", risk_rank=PERCENTILE_EXPR))
            ),
        )

    @classmethod
    def from_ranks(
        cls,
        spark: SparkSession,
        medians: dict,
        z_score_params: ZScoreParams,
        scores: np.ndarray,
        ranks: np.ndarray,
    ) -> Self:
        """Build from precomputed statistics. ``scores`` must be distinct and ascending, with percentiles in ``ranks``."""
        upper_bounds = pa.array(np.append(scores, np.nan)[1:], from_pandas=True)
        ranks_df = spark.createDataFrame(
            pa.table({"low": scores, "high": upper_bounds, "risk_rank": ranks}),
            _RANKS_SCHEMA,
        )
        return cls(medians, z_score_params, _build_rank_table(ranks_df.coalesce(1)))

    def transform(self, rows: DataFrame) -> DataFrame:
        scored_df = derive_columns(
            _with_risk_inputs(rows, self.medians),
            cvd_risk_score=_risk_score_expr(self.scales),
        )
        percentile_expr = "IF(cvd_risk_score IS NULL, NULL, coalesce(risk_rank, 0D))"
        shortfall_expr = (
            f"{RECOMMENDED_EXERCISE_DAYS} - {_filled('exercise_freq', self.medians)}"
        )
        return project(
            self.score_ranks.attach(scored_df, "cvd_risk_score"),
            *(name for name in rows.columns if name not in ENGINEERED_FEATURES),
            "bmi",
            map_pressure=clinical.mean_arterial_pressure(),
            pulse_pressure=clinical.pulse_pressure(),
            metabolic_score=clinical.metabolic_score("bmi"),
            age_hba1c_interaction=rounded(
                f"{_z('age', self.scales)} * {_z('hba1c', self.scales)}", 4
            ),
            cvd_risk_score="cvd_risk_score",
            treatment_intensity_ratio=rounded(
                f"treatment_cost / (1 + {percentile_expr})", 2
            ),
            exercise_deficit=rounded(
                f"IF({shortfall_expr} < 0, 0D, {shortfall_expr}) * (bmi / {HEALTHY_BMI})",
                2,
            ),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        replace_table(
            spark, f"{folder}/score_ranks", self.score_ranks.ranges.write.parquet
        )
        write_json(
            spark,
            self._document(folder),
            {"medians": self.medians, "scales": self.scales},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        statistics = read_json(spark, cls._document(folder))
        ranks_df = spark.read.schema(_RANKS_SCHEMA).parquet(
            recover_table(spark, f"{folder}/score_ranks")
        )
        return cls(
            statistics["medians"], statistics["scales"], _build_rank_table(ranks_df)
        )


def get_z_score_params(moments: Mapping[str, Moments]) -> ZScoreParams:
    return {
        name: [stats.mean, stats.sample_std or None] for name, stats in moments.items()
    }


def _build_rank_table(ranks_df: DataFrame) -> RangeTable:
    # Scores have four decimals and cluster near 0, where each bin covers ten distinct values. Bins widen in the sparse tails.
    return RangeTable(
        ranks_df,
        [],
        lambda score: f"floor(signum({score}) * log1p(abs({score})) * 1000)",
    )


def _filled(name: str, medians: Mapping[str, float | None]) -> str:
    return f"coalesce({name}, {number(medians[name])})"


def _with_risk_inputs(
    rows: DataFrame, medians: Mapping[str, float | None]
) -> DataFrame:
    return derive_columns(rows, bmi=clinical.bmi(), filled_ldl=_filled("ldl", medians))


def _z(name: str, z_score_params: ZScoreParams) -> str:
    mean, std = z_score_params[name]
    return f"(({name} - {number(mean)}) / {number(std)})"


def _risk_score_expr(z_score_params: ZScoreParams) -> str:
    terms = {name: _z(name, z_score_params) for name in STANDARDIZED_COLUMNS} | {
        "smoking": lookup("smoking_status", CVD_SMOKING)
    }
    return rounded(
        " + ".join(
            f"{number(weight)} * {terms[name]}" for name, weight in CVD_WEIGHTS.items()
        ),
        4,
    )


def with_engineered_features(rows: DataFrame) -> DataFrame:
    """Add the eight engineered features, fitting all statistics on the input itself."""
    return FeatureEngineer.fit(rows).transform(rows)


def with_equal_weight_risk(rows: DataFrame) -> DataFrame:
    """Add ``equal_weight_risk``: the sum of the age, sbp, hba1c and BMI z-scores and a smoking level.

    Missing or undefined terms default to 0, so the result is never null.
    """
    input_exprs = {
        "age": "age",
        "sbp": "sbp",
        "hba1c": "hba1c",
        "bmi": clinical.unrounded_bmi(),
    }
    moments = compute_column_moments(project(rows, **input_exprs), list(input_exprs))
    terms = [
        f"coalesce(try_divide({expr} - {number(moments[name].mean)}, {number(moments[name].sample_std)}), 0D)"
        for name, expr in input_exprs.items()
    ]
    return derive_columns(
        rows,
        equal_weight_risk=" + ".join(
            [*terms, lookup("smoking_status", EQUAL_WEIGHT_SMOKING, 0.0)]
        ),
    )
