"""Preprocessing of raw patient rows into feature vectors for training and scoring."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.expressions import array
from cohortwise.operators.blocks import to_matrix
from cohortwise.operators.cleaning import Standardizer, Winsorizer
from cohortwise.operators.encoding import CategoryEncoder
from cohortwise.operators.features import FeatureEngineer
from cohortwise.operators.frames import derive_columns, project, create_local_table
from cohortwise.operators.imputation import ChainedImputer, impute_missing
from cohortwise.operators.stage import Stage
from cohortwise.protocol import CATEGORICALS, MEASURES, NUMERIC_MODEL_INPUTS
from cohortwise.session import run_concurrently
from cohortwise.sources.storage import read_json, write_json

PRESETS = ("model", "basic")
# SQL expression that assembles a preprocessed row into the feature vector used by classifiers.
FEATURES_EXPR = "concat(numbers, CAST(indicators AS ARRAY<DOUBLE>))"


@dataclass(frozen=True)
class Preparation(Stage):
    """Replaces the numeric input columns with the null-free vectors ``numbers`` and ``indicators``.

    The 'model' preset engineers features, imputes all 19 numeric features by chained regression, winsorizes
    them at the 1% and 99% quantiles and standardizes them. Categoricals are mode-imputed and one-hot encoded
    with the first level dropped. The 'basic' preset imputes and standardizes the ten measures and keeps all levels.

    ``without`` names a numeric feature to ablate. It is set to null after feature engineering, so it does not
    contribute to imputation and is output as a constant 0.
    """

    engineer: FeatureEngineer | None
    imputer: ChainedImputer
    winsorizer: Winsorizer | None
    scaler: Standardizer
    encoder: CategoryEncoder
    without: str | None = None

    @classmethod
    def fit(cls, rows: DataFrame, preset: str = "model") -> Self:
        """Fit all stages without materializing intermediate rows. Each aggregation applies earlier stages on the fly."""
        if preset not in PRESETS:
            raise ValueError(f"Unknown preset {preset!r}; choose one of {PRESETS}.")
        is_model_preset = preset == "model"
        numeric_columns = NUMERIC_MODEL_INPUTS if is_model_preset else MEASURES

        def fit_numeric_stages() -> tuple[Stage | None, ...]:
            engineer = FeatureEngineer.fit(rows) if is_model_preset else None
            engineered_df = engineer.transform(rows) if is_model_preset else rows
            imputer = ChainedImputer.fit(engineered_df, numeric_columns)
            imputed_df = imputer.transform(engineered_df)
            winsorizer = (
                Winsorizer.fit(imputed_df, numeric_columns) if is_model_preset else None
            )
            winsorized_df = (
                winsorizer.transform(imputed_df) if is_model_preset else imputed_df
            )
            return (
                engineer,
                imputer,
                winsorizer,
                Standardizer.fit(winsorized_df, numeric_columns),
            )

        fit_encoder = partial(CategoryEncoder.fit, rows, CATEGORICALS, is_model_preset)
        numeric_stages, encoder = run_concurrently(
            rows.sparkSession, [fit_numeric_stages, fit_encoder]
        )
        return cls(*numeric_stages, encoder)

    def transform(self, rows: DataFrame) -> DataFrame:
        preprocessed_df = self._with_numbers(rows)
        indicator_column = "drop_first" if self.preset == "model" else "all_levels"
        return project(
            self.encoder.transform(preprocessed_df),
            *preprocessed_df.columns,
            indicators=indicator_column,
        )

    def transform_sparsely(self, rows: DataFrame) -> DataFrame:
        """Like ``transform``, but ``indicators`` holds each categorical's one-hot index, or -1 if it has none."""
        return self.encoder.with_indicator_positions(
            self._with_numbers(rows), "indicators", self.preset == "model"
        )

    def with_raw_numbers(self, rows: DataFrame) -> DataFrame:
        """Like ``transform_sparsely``, but ``numbers`` is left raw for ``number_cleaner`` to process."""
        numbers_expr = array(f"double({name})" for name in self.number_names)
        raw_df = derive_columns(self._engineered(rows), numbers=numbers_expr).drop(
            *self.number_names
        )
        return self.encoder.with_indicator_positions(
            raw_df, "indicators", self.preset == "model"
        )

    def number_cleaner(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that imputes, winsorizes and scales a batch, for rows already being sent to Python."""
        names, scaler = self.number_names, self.scaler
        limits = (
            self.winsorizer
            and np.array([self.winsorizer.limits[name] for name in names], float).T
        )
        scaling = np.array(
            [(scaler.means[name], scaler.deviations[name]) for name in names], float
        ).T
        return partial(
            _clean_numeric_features, self.imputer.as_arrays(), limits, scaling
        )

    def _engineered(self, rows: DataFrame) -> DataFrame:
        if self.engineer:
            rows = self.engineer.transform(rows)
        return (
            derive_columns(rows, **{self.without: "double(NULL)"})
            if self.without
            else rows
        )

    def _with_numbers(self, rows: DataFrame) -> DataFrame:
        rows = self._engineered(rows)
        for stage in filter(None, (self.imputer, self.winsorizer, self.scaler)):
            rows = stage.transform(rows)
        passthrough_columns = (
            name for name in rows.columns if name not in self.number_names
        )
        return project(
            rows,
            *passthrough_columns,
            numbers=array(f"coalesce({name}, 0D)" for name in self.number_names),
        )

    @property
    def preset(self) -> str:
        return "model" if self.engineer else "basic"

    @property
    def number_names(self) -> list[str]:
        return self.imputer.columns

    def positions(self) -> DataFrame:
        """Return the feature ``name`` at each zero-based ``position`` of each ``vector``."""
        indicators_df = derive_columns(
            self.encoder.positions(drop_first=self.preset == "model"),
            vector="'indicators'",
        )
        numeric_rows = [
            (position, name, "numbers")
            for position, name in enumerate(self.number_names)
        ]
        return (
            create_local_table(
                indicators_df.sparkSession, numeric_rows, indicators_df.schema
            )
            .coalesce(1)
            .union(indicators_df)
        )

    @cached_property
    def indicator_names(self) -> list[str]:
        return self.encoder.names(drop_first=self.preset == "model")

    @property
    def feature_names(self) -> list[str]:
        """Feature names in the order of the ``FEATURES_EXPR`` vector."""
        return self.number_names + self.indicator_names

    def save(self, spark: SparkSession, folder: str) -> None:
        stages = filter(
            None,
            (self.engineer, self.imputer, self.winsorizer, self.scaler, self.encoder),
        )
        run_concurrently(
            spark, [partial(stage.save, spark, folder) for stage in stages]
        )
        write_json(
            spark,
            self._document(folder),
            {"preset": self.preset, "without": self.without},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        metadata = read_json(spark, cls._document(folder))
        is_model_preset = metadata["preset"] == "model"
        return cls(
            FeatureEngineer.load(spark, folder) if is_model_preset else None,
            ChainedImputer.load(spark, folder),
            Winsorizer.load(spark, folder) if is_model_preset else None,
            Standardizer.load(spark, folder),
            CategoryEncoder.load(spark, folder),
            metadata["without"],
        )


def _clean_numeric_features(
    imputation: tuple, limits: np.ndarray | None, scaling: np.ndarray, numbers: pa.Array
) -> np.ndarray:
    """Impute, winsorize and scale a batch of numeric features.

    Matches the DataFrame path: only nulls are imputed, NaN compares above every limit, and values still missing become 0.
    """
    values, (means, deviations) = to_matrix(numbers).copy(), scaling
    is_null = (
        numbers.flatten().is_null().to_numpy(zero_copy_only=False).reshape(values.shape)
    )
    incomplete_rows = np.flatnonzero(is_null.any(axis=1))
    values[is_null] = impute_missing(values[incomplete_rows], *imputation)[
        is_null[incomplete_rows]
    ]
    is_still_missing = is_null & np.isnan(values) | np.isnan(means)
    if limits is not None:
        values = np.fmin(np.maximum(values, limits[0]), limits[1])
    return np.where(is_still_missing, 0, (values - means) / deviations)
