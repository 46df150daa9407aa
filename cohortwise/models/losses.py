"""Loss functions for the solvers. A model's *margin* is its raw output: log-odds or a regression estimate."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Loss(NamedTuple):
    """Per-row functions of margins and targets: the loss, its negative gradient (residual) and its hessian."""

    values: Callable[[np.ndarray, np.ndarray], np.ndarray]
    derivatives: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    prediction: Callable[[np.ndarray], np.ndarray]


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-log_odds, 80)))


def _log_loss(log_odds: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
    return (
        np.maximum(log_odds, 0)
        + np.log1p(np.exp(-np.abs(log_odds)))
        - outcomes * log_odds
    )


def _log_loss_derivatives(
    log_odds: np.ndarray, outcomes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    p = probability(log_odds)
    return outcomes - p, p * (1 - p)


def _half_squared_error(estimates: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return (targets - estimates) ** 2 / 2


def _half_squared_error_derivatives(
    estimates: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return targets - estimates, np.ones_like(estimates)


LOG_LOSS = Loss(_log_loss, _log_loss_derivatives, probability)
SQUARED_ERROR = Loss(_half_squared_error, _half_squared_error_derivatives, np.asarray)
