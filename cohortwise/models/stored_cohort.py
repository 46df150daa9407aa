"""Cohort storage shared by many fits, each with preprocessing fitted on its own training rows.

A stored row holds its raw numeric values, one integer code per categorical, and one role byte per fit. Each statistics
pass covers all fits, so an additional fit needs no extra passes and only one extra byte per row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.functions.expressions import array, quote
from cohortwise.models.examples import (
    Batch,
    Examples,
    read_row_metadata,
    row_metadata_columns,
    select_batch_rows,
)
from cohortwise.models.losses import LOG_LOSS, Loss
from cohortwise.models.preparation import Preparation
from cohortwise.models.recipes import (
    STORED_NUMERIC_EXPRS,
    FeatureEngineeringStats,
    PreprocessingRecipe,
)
from cohortwise.operators.blocks import PartialSums, to_matrix
from cohortwise.operators.cleaning import WINSOR_QUANTILES, Standardizer, Winsorizer
from cohortwise.operators.encoding import CategoryEncoder
from cohortwise.operators.features import (
    MEDIAN_IMPUTED_COLUMNS,
    STANDARDIZED_COLUMNS,
    FeatureEngineer,
    get_z_score_params,
)
from cohortwise.operators.frames import project
from cohortwise.operators.imputation import ChainedImputer
from cohortwise.operators.packing import PackedArray, pack, unpack
from cohortwise.operators.shard_statistics import (
    interpolated_quantiles,
    compute_moments,
    value_counts,
)
from cohortwise.operators.shards import Shards, compute_shard_count
from cohortwise.protocol import (
    CATEGORICALS,
    KEY,
    LABEL,
    HAS_LABEL,
    MEASURES,
    NUMERIC_MODEL_INPUTS,
)
from cohortwise.session import run_concurrently
from cohortwise.sources.storage import temporary_checkpoint

FITTED = "fitted"
VALIDATION = "validation"
TEST = "test"
_ROLE_CODES = {FITTED: 1, VALIDATION: 2, TEST: 3}
# One in this many training rows is flagged as a holdout row.
_SPARE_EVERY = 10


@dataclass(frozen=True)
class FitSpec:
    """SQL predicates that select one fit's training, validation and test rows."""

    learns: str
    validates: str = "false"
    tests: str = "false"
    without: str | None = None


@dataclass(frozen=True)
class Target:
    """A prediction target: its column, the SQL predicate for labelled rows, the loss and the preprocessing preset."""

    column: str
    is_known: str
    loss: Loss
    preset: str


OUTCOME_TARGET = Target(LABEL, HAS_LABEL, LOG_LOSS, "model")


class CohortBlock(NamedTuple):
    """The rows of one shard. Spark caches and stores them packed, and tasks receive column-major matrices."""

    keys: np.ndarray
    targets: np.ndarray
    draws: np.ndarray
    digests: np.ndarray
    numbers: np.ndarray
    levels: np.ndarray
    roles: np.ndarray

    def __reduce__(self) -> tuple:
        return _unpack_cohort_block, tuple(map(pack, self))

    def rows(self, fit: int, role: str = FITTED) -> np.ndarray:
        return np.flatnonzero(self.roles[:, fit] == _ROLE_CODES[role])

    def fitted_numbers(self, fit: int) -> np.ndarray:
        return self.numbers.T.take(self.rows(fit), axis=1).T

    def examples(
        self, fit: int, role: str, recipe: PreprocessingRecipe, batch: Batch
    ) -> Examples:
        indices = self.rows(fit, role)
        indices = indices[select_batch_rows(self.draws[indices], batch)]
        raw_values, levels = (
            matrix.T.take(indices, axis=1).T for matrix in (self.numbers, self.levels)
        )
        vectors = recipe.vectors(raw_values, levels)
        draws = self.draws[indices]
        return Examples(
            vectors,
            self.keys[indices],
            self.targets[indices],
            draws,
            draws % _SPARE_EVERY == 0,
        )


class StoredCohort:
    """A cohort stored as ``shards`` of ``CohortBlock``, with per-fit ``recipes`` and training set statistics.

    For each fit's training rows, ``sizes`` holds the row count, ``target_sums`` the sum of the targets, and
    ``digests`` a checksum that changes when any of their values change.
    """

    def __init__(
        self, patients: DataFrame, fits: Sequence[FitSpec], target: Target, seed: int
    ):
        self.spark = patients.sparkSession
        self._fits = fits
        self._is_full = target.preset == "model"
        self.number_names = list(NUMERIC_MODEL_INPUTS if self._is_full else MEASURES)
        numeric_exprs = list(
            STORED_NUMERIC_EXPRS.values() if self._is_full else MEASURES
        )
        hash_inputs = (
            f"{column}, {column} IS NULL"
            for column in (KEY, quote(target.column), *CATEGORICALS)
        )
        columns = row_metadata_columns(KEY, target.column, seed) | {
            "_numbers": array(
                f"coalesce(double({expr}), double('NaN'))" for expr in numeric_exprs
            ),
            "_digest": f"xxhash64({', '.join(hash_inputs)}, _numbers)",
            "_roles": array(_role_code_expr(fit, target) for fit in fits),
        }
        with temporary_checkpoint(
            project(patients, *CATEGORICALS, **columns)
        ) as cohort_df:
            fit_encoder = partial(CategoryEncoder.fit, cohort_df, CATEGORICALS)
            self.n_rows, self._levels = run_concurrently(
                self.spark, [cohort_df.count, fit_encoder]
            )
            build_block = partial(_build_cohort_block, len(numeric_exprs), len(fits))
            encoded_df = self._levels.with_level_numbers(cohort_df, "_levels").drop(
                *CATEGORICALS
            )
            self.shards = Shards.of(
                encoded_df, "_key", compute_shard_count(self.n_rows), build_block
            )

        self._fit_nos = range(len(fits))
        fit_stats = self.shards.sum(
            partial(_compute_fit_stats, self._fit_nos, self._levels.n_level_numbers)
        )
        self.sizes, self.target_sums, self.digests = (
            [fit_stats[fit, name].item() for fit in self._fit_nos]
            for name in ("size", "target_sum", "digest")
        )
        self._level_counts = [fit_stats[fit, "levels"] for fit in self._fit_nos]
        self.recipes = [
            PreprocessingRecipe(
                self._levels.indicators(counts, self._is_full),
                fit.without and self.number_names.index(fit.without),
            )
            for fit, counts in zip(fits, self._level_counts)
        ]
        self._learn_numbers()

    def preparation(self, fit: int) -> Preparation:
        """Convert a fit's recipe to a ``Preprocessor`` that can be saved and applied to any DataFrame."""
        recipe = self.recipes[fit]
        engineer = None
        winsorizer = None
        if self._is_full:
            engineer = FeatureEngineer.from_ranks(self.spark, *recipe.engineering)
            winsorizer = Winsorizer(
                dict(zip(self.number_names, _nan_to_none(recipe.limits)))
            )
        encoder = self._levels.restricted(self._level_counts[fit], self._is_full)
        return Preparation(
            engineer,
            self._imputers[fit],
            winsorizer,
            self._scalers[fit],
            encoder,
            self._fits[fit].without,
        )

    def _learn_numbers(self) -> None:
        """Fit the numeric stages in order, each on the training rows as transformed by the preceding stages."""
        shards = self.shards
        fit_nos = self._fit_nos
        recipes = self.recipes

        def apply_recipe(block: CohortBlock, fit: int) -> np.ndarray:
            return recipes[fit].numbers(block.fitted_numbers(fit))

        def sum_partials(
            partials: Callable[[int, np.ndarray], PartialSums],
            limit: int,
            gapped_only: bool = False,
        ) -> dict:
            return shards.sum(
                lambda block: (
                    entry
                    for fit in fit_nos
                    for entry in partials(fit, apply_recipe(block, fit))
                ),
                limit,
            )

        def update_recipes(field: str, values: Sequence) -> None:
            recipes[:] = [
                recipe._replace(**{field: value})
                for recipe, value in zip(recipes, values, strict=True)
            ]

        if self._is_full:
            update_recipes("engineering", _fit_engineering_stats(shards, fit_nos))
        observed_moments = list(compute_moments(shards, apply_recipe, fit_nos).values())
        self._imputers = ChainedImputer.fit_each(
            self.number_names, observed_moments, sum_partials
        )
        update_recipes(
            "imputation", [imputer.as_arrays() for imputer in self._imputers]
        )
        if self._is_full:
            update_recipes(
                "limits",
                list(
                    interpolated_quantiles(
                        shards, apply_recipe, fit_nos, WINSOR_QUANTILES
                    ).values()
                ),
            )
        cleaned_moments = compute_moments(shards, apply_recipe, fit_nos).values()
        self._scalers = [
            Standardizer.from_moments(dict(zip(self.number_names, moments)))
            for moments in cleaned_moments
        ]
        scaling_params = [
            [list(scaler.means.values()), list(scaler.deviations.values())]
            for scaler in self._scalers
        ]
        update_recipes(
            "scaling", [np.array(params, float).T for params in scaling_params]
        )


def _fit_engineering_stats(
    shards: Shards, fit_nos: range
) -> list[FeatureEngineeringStats]:
    imputed_indices = [
        list(STORED_NUMERIC_EXPRS).index(name) for name in MEDIAN_IMPUTED_COLUMNS
    ]
    medians = interpolated_quantiles(
        shards,
        lambda block, fit: block.fitted_numbers(fit)[:, imputed_indices],
        fit_nos,
        [0.5],
    )
    stats = [
        FeatureEngineeringStats(
            dict(zip(MEDIAN_IMPUTED_COLUMNS, _nan_to_none(medians[fit][:, 0])))
        )
        for fit in fit_nos
    ]

    def select_z_score_inputs(block: CohortBlock, fit: int) -> np.ndarray:
        inputs = stats[fit].inputs(block.fitted_numbers(fit))
        return np.column_stack([inputs[name] for name in STANDARDIZED_COLUMNS])

    def compute_risk_scores(block: CohortBlock, fit: int) -> np.ndarray:
        return stats[fit].risk_scores(stats[fit].inputs(block.fitted_numbers(fit)))

    for fit, moments in compute_moments(shards, select_z_score_inputs, fit_nos).items():
        stats[fit] = stats[fit]._replace(
            scales=get_z_score_params(dict(zip(STANDARDIZED_COLUMNS, moments)))
        )
    return [
        stats[fit].with_score_counts(*score_counts)
        for fit, score_counts in value_counts(
            shards, compute_risk_scores, fit_nos
        ).items()
    ]


def _role_code_expr(fit: FitSpec, target: Target) -> str:
    conditions = {
        FITTED: f"({fit.learns}) AND {target.is_known}",
        VALIDATION: fit.validates,
        TEST: fit.tests,
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {_ROLE_CODES[role]}Y"
        for role, condition in conditions.items()
    )
    return f"CASE {when_clauses} ELSE 0Y END"


def _build_cohort_block(
    n_numbers: int, n_fits: int, batch: pa.RecordBatch
) -> CohortBlock:
    widths = {"_numbers": n_numbers, "_levels": len(CATEGORICALS), "_roles": n_fits}
    matrices = (to_matrix(batch[name], width) for name, width in widths.items())
    return CohortBlock(
        *read_row_metadata(batch), batch["_digest"].to_numpy(), *matrices
    )


def _unpack_cohort_block(*packed: PackedArray) -> CohortBlock:
    return CohortBlock(*(unpack(packed_array, "F") for packed_array in packed))


def _compute_fit_stats(
    fit_nos: range, n_levels: int, block: CohortBlock
) -> PartialSums:
    for fit in fit_nos:
        train_indices = block.rows(fit)
        yield (fit, "size"), np.array([len(train_indices)])
        yield (fit, "target_sum"), block.targets[train_indices].sum(keepdims=True)
        yield (fit, "digest"), block.digests[train_indices].sum(keepdims=True)
        yield (fit, "levels"), np.bincount(
            block.levels[train_indices].ravel(), minlength=n_levels
        )


def _nan_to_none(values: np.ndarray) -> list:
    return np.where(np.isnan(values), None, values).tolist()
