"""Chained-regression imputation, fitted in three passes over the data regardless of the number of regressions.

For rows with the same missingness pattern, every imputed value is a linear function of the observed values.
One cross-product matrix per pattern is therefore a sufficient statistic for every regression in every
iteration, and it can be updated for new imputed values without rescanning the rows.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from cohortwise.functions.expressions import array, quote
from cohortwise.operators.blocks import (
    PartialSums,
    group_positions,
    sum_blocks,
    to_matrix,
)
from cohortwise.operators.frames import TooManyRowsError, derive_columns, project
from cohortwise.operators.stage import Moments, Stage, compute_column_moments

MAX_ITERATIONS = 10
TOLERANCE = 1e-3
MAX_PATTERN_BYTES = 256 << 20
_MAX_EVIDENCE_ITERATIONS = 300
_EVIDENCE_TOLERANCE = 1e-3
_NONINFORMATIVE_PRIOR = 2e-6

# A target column index and its regression weights: one per centred column, followed by the intercept.
ImputationStep = tuple[int, list[float]]
# One step batched across all fits: their target column indices, and a weight matrix with one row per fit.
BatchedImputationStep = tuple[np.ndarray, np.ndarray]
# Returns each fit's cross-products over the rows where its target is observed, after applying the steps so far.
CrossProducts = Callable[[np.ndarray, list[BatchedImputationStep]], np.ndarray]


class PartialSumAggregator(Protocol):
    """Sums the output of ``partial_sums_fn(fit, values)`` by key in a single pass, allowing at most ``limit`` keys."""

    def __call__(
        self,
        partial_sums_fn: Callable[[int, np.ndarray], PartialSums],
        limit: int,
        gapped_only: bool = False,
    ) -> dict:
        """Run the aggregation. If ``gapped_only`` is set, rows with no missing values may be skipped."""


@dataclass(frozen=True)
class ChainedImputer(Stage):
    """Imputes each column's missing values from the row's other columns, preserving their correlations.

    Missing values are initialized to the column mean. Each iteration visits the columns, fewest missing values
    first, and replaces the imputed values with the predictions of a Bayesian ridge regression on the other
    columns. It stops after ten iterations, or once the total absolute change in every row is below 0.001 times
    the largest observed magnitude. Observed values never change, and a column that was entirely null during
    fitting is neither imputed nor used as a predictor.
    """

    columns: list[str]
    means: list[float | None]
    sweeps: list[list[ImputationStep]]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        pattern_bytes: int = MAX_PATTERN_BYTES,
    ) -> Self:
        def aggregate(
            partial_sums_fn: Callable[[int, np.ndarray], PartialSums],
            limit: int,
            gapped_only: bool = False,
        ) -> dict:
            vectors_df = project(
                rows.where(_any_null_expr(columns) if gapped_only else "true"),
                vector=_vector_expr(columns),
            )
            return sum_blocks(
                vectors_df,
                lambda batch: partial_sums_fn(0, to_matrix(batch["vector"])),
                limit,
            )

        return cls.fit_each(
            columns,
            [list(compute_column_moments(rows, columns).values())],
            aggregate,
            pattern_bytes,
        )[0]

    @classmethod
    def fit_each(
        cls,
        columns: Sequence[str],
        moments: Sequence[list[Moments]],
        add_up: PartialSumAggregator,
        pattern_bytes: int = MAX_PATTERN_BYTES,
    ) -> list[Self]:
        """Fit several imputers in shared passes over the data, given the column moments for each fit.

        Falls back to one pass per regression if the per-pattern matrices would exceed ``pattern_bytes``.
        """
        initial_imputers = [
            cls(list(columns), [stats.mean for stats in fit_moments], [])
            for fit_moments in moments
        ]
        means = np.array([imputer.means for imputer in initial_imputers], dtype=float)
        try:
            cross_products_fn = _MissingPatternProducts(add_up, means, pattern_bytes)
        except TooManyRowsError:
            cross_products_fn = partial(_scan_cross_products, add_up, means)
        iterations_by_fit = _fit_iterations(
            np.array([[stats.n for stats in fit_moments] for fit_moments in moments]),
            cross_products_fn,
        )
        tolerances = [
            TOLERANCE * max(stats.magnitude or 0.0 for stats in fit_moments)
            for fit_moments in moments
        ]
        iteration_counts = _count_iterations_to_converge(
            add_up, means, iterations_by_fit, tolerances
        )
        return [
            replace(imputer, sweeps=iterations[:count])
            for imputer, iterations, count in zip(
                initial_imputers, iterations_by_fit, iteration_counts
            )
        ]

    def transform(self, rows: DataFrame) -> DataFrame:
        n_columns = len(self.columns)
        model_arrays = self.as_arrays()

        @arrow_udf("array<double>")
        def impute_udf(vectors: pa.Array) -> pa.Array:
            values = impute_missing(to_matrix(vectors, n_columns), *model_arrays)
            offsets = np.concatenate(
                [[0], np.cumsum(vectors.value_lengths().to_numpy())]
            ).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, pa.array(values.ravel(), from_pandas=True)
            )

        # Pass an empty array for complete rows, so only rows with missing values are serialized to Python.
        udf_input = expr(
            f"IF({_any_null_expr(self.columns)}, {_vector_expr(self.columns)}, array())"
        )
        imputed_df = rows.withColumn("_fills", impute_udf(udf_input))
        imputed_exprs = {
            name: f"coalesce({quote(name)}, get(_fills, {i}))"
            for i, name in enumerate(self.columns)
        }
        return derive_columns(imputed_df, **imputed_exprs).drop("_fills")

    def as_arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the model arguments for ``impute_missing``: the means, and each step's target column and weights."""
        columns, weights = zip(
            *(step for iteration in self.sweeps for step in iteration)
        )
        return np.array(self.means, dtype=float), np.array(columns), np.array(weights)


def impute_missing(
    values: np.ndarray, means: np.ndarray, columns: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    state, missing_mask = _init_imputation_state(values, means)
    _apply_steps(state, missing_mask, zip(columns.tolist(), weights))
    return np.where(np.isnan(values), state[:, :-1] + means, values)


def _init_imputation_state(
    values: np.ndarray, means: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centred values (missing set to 0, intercept column appended) and the missing-value mask."""
    centred = values - means
    missing_mask = np.isnan(centred)
    state = np.ones((len(values), len(means) + 1))
    state[:, :-1] = np.where(missing_mask, 0.0, centred)
    return state, missing_mask


def _vector_expr(columns: Sequence[str]) -> str:
    return array(f"double({quote(name)})" for name in columns)


def _any_null_expr(columns: Sequence[str]) -> str:
    return " OR ".join(f"{quote(name)} IS NULL" for name in columns)


def _apply_steps(
    state: np.ndarray, missing_mask: np.ndarray, steps: Iterable[ImputationStep]
) -> None:
    missing_indices = [np.flatnonzero(column_mask) for column_mask in missing_mask.T]
    column_views = list(state.T)
    for column, weights in steps:
        if (row_indices := missing_indices[column]).size:
            column_views[column][row_indices] = state.take(row_indices, 0).dot(weights)


def _fit_iterations(
    observed_counts: np.ndarray, cross_products_fn: CrossProducts
) -> list[list[list[ImputationStep]]]:
    """Compute each fit's iterations, given its non-null count per column. Each step is batched across all fits."""
    n_fits, n_columns = observed_counts.shape
    steps: list[BatchedImputationStep] = []
    for targets in list(np.argsort(-observed_counts, kind="stable").T) * MAX_ITERATIONS:
        steps.append(
            (targets, _fit_bayesian_ridge(cross_products_fn(targets, steps), targets))
        )
    return [
        [_get_steps_for_fit(iteration, fit) for iteration in batched(steps, n_columns)]
        for fit in range(n_fits)
    ]


def _get_steps_for_fit(
    steps: Sequence[BatchedImputationStep], fit: int
) -> list[ImputationStep]:
    return [(int(targets[fit]), weights[fit].tolist()) for targets, weights in steps]


def _fit_bayesian_ridge(cross_products: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute each fit's ridge weights from cross-products, choosing the penalty by evidence maximization (MacKay 1992)."""
    fit_indices = np.arange(len(targets))
    n = np.maximum(cross_products[:, -1, -1], 1)
    means = cross_products[:, -1, :-1] / n[:, None]
    scatter = (
        cross_products[:, :-1, :-1] - cross_products[:, :-1, -1:] * means[:, None, :]
    )
    total_ss = np.maximum(scatter[fit_indices, targets, targets], 0)
    predictor_mask = np.arange(means.shape[1]) != targets[:, None]
    eigenvalues, eigenvectors = np.linalg.eigh(
        scatter * predictor_mask[:, None, :] * predictor_mask[:, :, None]
    )
    # Zero-variance directions, such as those from the masked target or collinear columns, get zero weight.
    has_variance = eigenvalues > 1e-14 * np.abs(eigenvalues[:, -1:])
    eigenvalues = np.where(has_variance, eigenvalues, 1)
    projected_xty = (
        np.einsum(
            "fca,fc->fa", eigenvectors, scatter[fit_indices, targets] * predictor_mask
        )
        * has_variance
    )

    penalty = total_ss / n
    unconverged = np.ones(len(fit_indices), dtype=bool)
    eigen_coefs = projected_xty / (eigenvalues + penalty[:, None])
    for _ in range(_MAX_EVIDENCE_ITERATIONS):
        effective_dof = (
            has_variance * eigenvalues / (eigenvalues + penalty[:, None])
        ).sum(axis=1)
        residual_ss = np.maximum(
            total_ss
            - (eigen_coefs * (2 * projected_xty - eigenvalues * eigen_coefs)).sum(
                axis=1
            ),
            0,
        )
        weight_precision = (effective_dof + _NONINFORMATIVE_PRIOR) / (
            (eigen_coefs**2).sum(axis=1) + _NONINFORMATIVE_PRIOR
        )
        noise_precision = (np.maximum(n - effective_dof, 0) + _NONINFORMATIVE_PRIOR) / (
            residual_ss + _NONINFORMATIVE_PRIOR
        )
        penalty = np.where(unconverged, weight_precision / noise_precision, penalty)
        previous_coefs = eigen_coefs
        eigen_coefs = projected_xty / (eigenvalues + penalty[:, None])
        unconverged &= (
            np.abs(
                np.einsum("fca,fa->fc", eigenvectors, eigen_coefs - previous_coefs)
            ).sum(axis=1)
            >= _EVIDENCE_TOLERANCE
        )
        if not unconverged.any():
            break

    slopes = np.einsum("fca,fa->fc", eigenvectors, eigen_coefs) * predictor_mask
    return np.column_stack(
        [slopes, means[fit_indices, targets] - (slopes * means).sum(axis=1)]
    )


class _MissingPatternProducts:
    """Cross-products per fit and missingness pattern, aggregated in one pass and updated incrementally for each step."""

    def __init__(self, add_up: PartialSumAggregator, means: np.ndarray, max_bytes: int):
        (self.n_fits, n_columns), self.applied = means.shape, 0
        totals = add_up(
            partial(_cross_products_by_pattern, means),
            max_bytes // (8 * (n_columns + 1) ** 2),
        )
        keys = sorted(totals)
        self.fits = np.array([key[0] for key in keys], dtype=int)
        self.gaps = np.array([key[1:] for key in keys], dtype=bool).reshape(
            -1, n_columns
        )
        self.products = np.array([totals[key] for key in keys]).reshape(
            -1, n_columns + 1, n_columns + 1
        )

    def __call__(
        self, targets: np.ndarray, steps: list[BatchedImputationStep]
    ) -> np.ndarray:
        for columns, weights in steps[self.applied :]:
            patterns = np.flatnonzero(self._lacks(columns))
            pattern_targets = columns[self.fits[patterns]]
            pattern_weights = weights[self.fits[patterns]]
            imputed_products = np.einsum(
                "pab,pb->pa", self.products[patterns], pattern_weights
            )
            imputed_products[np.arange(len(patterns)), pattern_targets] = (
                imputed_products * pattern_weights
            ).sum(axis=1)
            self.products[patterns, pattern_targets, :] = self.products[
                patterns, :, pattern_targets
            ] = imputed_products
        self.applied = len(steps)
        has_target = ~self._lacks(targets)
        return np.stack(
            [
                self.products[has_target & (self.fits == fit)].sum(axis=0)
                for fit in range(self.n_fits)
            ]
        )

    def _lacks(self, columns: np.ndarray) -> np.ndarray:
        """Return a mask of the patterns in which their fit's column, ``columns[fit]``, is missing."""
        return self.gaps[np.arange(len(self.fits)), columns[self.fits]]


def _cross_products_by_pattern(
    means: np.ndarray, fit: int, values: np.ndarray
) -> PartialSums:
    state, missing_mask = _init_imputation_state(values, means[fit])
    packed_mask = np.ascontiguousarray(np.packbits(missing_mask, axis=1))
    _, pattern_ids = np.unique(
        packed_mask.view(f"V{packed_mask.shape[1]}").ravel(), return_inverse=True
    )
    for _, row_indices in group_positions(pattern_ids):
        yield (fit, *map(int, missing_mask[row_indices[0]])), state[
            row_indices
        ].T @ state[row_indices]


def _scan_cross_products(
    add_up: PartialSumAggregator,
    means: np.ndarray,
    targets: np.ndarray,
    steps: list[BatchedImputationStep],
) -> np.ndarray:
    def compute_observed_products(fit: int, values: np.ndarray) -> PartialSums:
        state, missing_mask = _init_imputation_state(values, means[fit])
        _apply_steps(state, missing_mask, _get_steps_for_fit(steps, fit))
        observed = state[~missing_mask[:, targets[fit]]]
        yield (fit,), observed.T @ observed

    size = means.shape[1] + 1
    cross_products = np.zeros((len(means), size, size))
    for (fit,), total in add_up(compute_observed_products, len(means)).items():
        cross_products[fit] = total.reshape(size, size)
    return cross_products


def _count_iterations_to_converge(
    add_up: PartialSumAggregator,
    means: np.ndarray,
    iterations_by_fit: Sequence[list[list[ImputationStep]]],
    tolerances: Sequence[float],
) -> list[int]:
    """Return each fit's iteration count until every row changes by less than its tolerance, up to ``MAX_ITERATIONS``."""

    def count_unconverged_rows(fit: int, values: np.ndarray) -> PartialSums:
        state, missing_mask = _init_imputation_state(
            values[np.isnan(values).any(axis=1)], means[fit]
        )
        counts = []
        for iteration in iterations_by_fit[fit]:
            previous_state = state.copy()
            _apply_steps(state, missing_mask, iteration)
            counts.append(
                (np.abs(state - previous_state).sum(axis=1) >= tolerances[fit]).sum()
            )
        yield (fit,), np.array(counts)

    unconverged_counts = add_up(count_unconverged_rows, len(means), gapped_only=True)
    converged_iterations = (
        np.flatnonzero(unconverged_counts.get((fit,), np.zeros(1)) == 0)
        for fit in range(len(means))
    )
    return [
        int(indices[0]) + 1 if indices.size else MAX_ITERATIONS
        for indices in converged_iterations
    ]
