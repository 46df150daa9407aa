"""L2-regularized linear models, logistic by default, trained for many fits and penalties in shared data passes.

Each model has its own L-BFGS optimizer, and a single pass computes the loss and gradient for all of them. The pass
also aggregates the Hessian block of a few leading features and the Hessian diagonal of the rest. With these as a
preconditioner, collinear features and rare categories cost few extra passes, and nothing scales quadratically with
the number of categories.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import replace

import numpy as np

from cohortwise.models.examples import (
    ExampleSets,
    ExampleProvider,
    precomputed_provider,
)
from cohortwise.models.lbfgs import LbfgsOptimizer
from cohortwise.models.linear import LinearClassifier
from cohortwise.models.losses import LOG_LOSS, Loss
from cohortwise.models.settings import Logistic
from cohortwise.operators.shards import PickledFunction, KeyedSums

MAX_PASSES = 2000
TOLERANCE = 1e-9
NUM_LEADING_FEATURES = 48
# At or above this row count, the work per pass matters more than the number of passes.
SHARED_START_ROWS = 200_000
# At or above this row count, the large initial steps are taken on a random subsample.
ROUGH_START_ROWS = 500_000
# The subsample is one of at least this many batches, and is abandoned if it has not converged in this many passes.
_LEAST_PARTS, _ROUGH_PASSES = 16, 15


def fit_linear_models(
    sets: ExampleSets, models: Sequence[tuple[int, Logistic]], loss: Loss = LOG_LOSS
) -> Iterator[tuple[int, LinearClassifier]]:
    """Yield the index and trained model of each ``(fit, settings)`` as it converges. Classifiers need both classes.

    The objective is C times the total loss plus half the squared L2 norm of the weights. The intercept is unpenalized.

    On large datasets the penalty barely moves the optimum, so each fit is solved once with the default penalty and its
    other models warm-start from that solution. A model does not depend on which others are trained with or before it.
    """
    # A point is a parameter vector: the intercept followed by the weights.
    starts, pending = {fit: np.zeros(1 + sets.widths[fit]) for fit, _ in models}, dict(
        enumerate(models)
    )
    if sets.n_rows >= SHARED_START_ROWS:
        solved = sets.starts.setdefault(loss, {})
        unsolved = {fit: (fit, Logistic()) for fit in starts if fit not in solved}
        if unsolved and sets.n_rows >= ROUGH_START_ROWS:
            starts |= _compute_warm_starts(sets, unsolved, starts, loss)
        for fit, model in _minimize_models(sets, unsolved, starts, loss):
            solved[fit] = model
        starts = {
            fit: np.append(solved[fit].intercept, solved[fit].weights) for fit in starts
        }
        for idx, (fit, settings) in enumerate(models):
            if settings.c == Logistic.c:
                del pending[idx]
                yield idx, solved[fit]
    yield from _minimize_models(sets, pending, starts, loss)


def _compute_warm_starts(
    sets: ExampleSets,
    by_fit: Mapping[int, tuple[int, Logistic]],
    starts: Mapping[int, np.ndarray],
    loss: Loss,
) -> dict[int, np.ndarray]:
    """Solve each fit on a random subsample to get a starting point a few steps from the full-data optimum.

    A subsample with only one class has no optimum, so its fit is omitted from the result.
    """
    fits = list(by_fit)
    batch = (0, max(sets.n_rows // ROUGH_START_ROWS, _LEAST_PARTS))
    warm_starts = {}
    sampled = sets.shards.map(
        lambda examples_of: precomputed_provider(
            {fit: examples_of(fit, batch=batch) for fit in fits}
        )
    )
    subsample = replace(sets, shards=sampled.packed().cached())
    try:
        with suppress(ArithmeticError):
            for fit, model in _minimize_models(
                subsample, by_fit, starts, loss, _ROUGH_PASSES
            ):
                warm_starts[fit] = np.append(model.intercept, model.weights)
    finally:
        subsample.shards.uncache()
    return warm_starts


def _minimize_models(
    sets: ExampleSets,
    models: Mapping[int, tuple[int, Logistic]],
    starts: Mapping[int, np.ndarray],
    loss: Loss,
    max_passes: int = MAX_PASSES,
) -> Iterator[tuple[int, LinearClassifier]]:
    """Optimize each model from its fit's starting point. Models with the same fit and point share one evaluation."""
    optimizers = {
        idx: LbfgsOptimizer(starts[fit], TOLERANCE) for idx, (fit, _) in models.items()
    }
    evaluate = PickledFunction(_compute_loss_and_derivatives, loss)
    for _ in range(max_passes):
        if not optimizers:
            return
        models_by_point: dict[tuple[int, bytes], list[int]] = {}
        for idx, optimizer in optimizers.items():
            models_by_point.setdefault(
                (models[idx][0], optimizer.point.tobytes()), []
            ).append(idx)
        points: dict[int, dict[int, np.ndarray]] = {}
        for (fit, _), (first, *_) in models_by_point.items():
            points.setdefault(fit, {})[first] = optimizers[first].point
        sizes = (
            len(point)
            for fit_points in points.values()
            for point in fit_points.values()
        )
        n_bytes = 8 * sum(
            2 * size + min(size, NUM_LEADING_FEATURES) ** 2 for size in sizes
        )
        sums = sets.shards.sum(evaluate.given(points), n_bytes=n_bytes)
        for indices in models_by_point.values():
            for idx in indices:
                _advance(optimizers[idx], models[idx][1].c * sums[indices[0]])
                if optimizers[idx].settled:
                    intercept, *weights = optimizers.pop(idx).point.tolist()
                    yield idx, LinearClassifier(weights, intercept)
    raise ArithmeticError(f"A linear model did not converge in {max_passes} passes.")


def _advance(descent: LbfgsOptimizer, sums: np.ndarray) -> None:
    size = len(descent.point)
    n_leading = min(len(descent.point), NUM_LEADING_FEATURES)
    (loss,), gradient, diagonal, hessian = np.split(sums, [1, 1 + size, 1 + 2 * size])
    is_penalized = np.arange(size) > 0
    inverse = np.linalg.pinv(
        hessian.reshape(n_leading, -1) + np.diag(is_penalized[:n_leading]),
        hermitian=True,
    )

    def precondition(vector: np.ndarray) -> np.ndarray:
        return np.append(
            inverse @ vector[:n_leading],
            vector[n_leading:] / (diagonal[n_leading:] + 1),
        )

    weights = descent.point * is_penalized
    descent.advance(loss + weights @ weights / 2, gradient + weights, precondition)


def _compute_loss_and_derivatives(
    loss: Loss, points: dict[int, dict[int, np.ndarray]], examples_of: ExampleProvider
) -> KeyedSums:
    """Yield each model's loss, gradient, Hessian diagonal and leading Hessian block as one flat array."""
    for fit, fit_points in points.items():
        examples = examples_of(fit)
        params = np.array(list(fit_points.values()))
        n_leading = min(params.shape[1], NUM_LEADING_FEATURES)
        losses = np.zeros(len(fit_points))
        hessians = np.zeros((len(fit_points), n_leading, n_leading))
        gradients, diagonals = np.zeros((2, *params.shape))
        for rows, columns, matrix in examples.features.short_pieces():
            inputs = np.ones((1 + len(columns), len(matrix)))
            active = np.append(0, 1 + columns)
            inputs[1:] = matrix.T
            margins = params[:, active] @ inputs
            targets = examples.targets[rows]
            residuals, curvatures = loss.derivatives(margins, targets)
            leading = active[active < n_leading]
            trailing = active[active >= n_leading]
            losses += loss.values(margins, targets).sum(axis=1)
            gradients[:, active] -= residuals @ inputs.T
            diagonals[:, trailing] += curvatures @ inputs[len(leading) :].T ** 2
            for hessian, sqrt_curvatures in zip(hessians, np.sqrt(curvatures)):
                weighted = inputs[: len(leading)] * sqrt_curvatures
                hessian[leading[:, None], leading] += weighted @ weighted.T
        diagonals[:, :n_leading] = hessians.diagonal(axis1=1, axis2=2)
        yield from zip(
            fit_points,
            np.column_stack(
                [losses, gradients, diagonals, hessians.reshape(len(fit_points), -1)]
            ),
        )
