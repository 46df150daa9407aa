"""Limited-memory BFGS (Liu and Nocedal 1989), stepped one evaluation at a time so optimizers can share a data pass."""

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
# Reset the history when a step's predicted decrease exceeds this fraction of the objective: after such a long step,
# the preconditioner estimates the curvature better than past steps do.
_LONG_STEP_THRESHOLD = 1e-2

# Multiplies a vector by an approximate inverse Hessian.
Preconditioner = Callable[[np.ndarray], np.ndarray]


class LbfgsOptimizer:
    """State of one minimization. Evaluate the objective at ``point`` and call ``advance`` until ``settled`` is true.

    It converges once the next step's predicted decrease is at most ``tolerance`` times the objective. The history
    holds 2 * ``HISTORY_SIZE`` vectors, so memory is linear rather than quadratic in the number of weights.
    """

    def __init__(self, start: np.ndarray, tolerance: float):
        self.point, self.settled = start, False
        self._tolerance = tolerance
        self._accepted: tuple[np.ndarray, float, np.ndarray] | None = None
        self._history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
            maxlen=HISTORY_SIZE
        )

    def advance(
        self,
        value: float,
        gradient: np.ndarray,
        precondition: Preconditioner | None = None,
    ) -> None:
        if self._accepted:
            prev_point, prev_value, prev_gradient = self._accepted
            step = self.point - prev_point
            grad_diff = gradient - prev_gradient
            predicted_decrease = -prev_gradient @ step
            if not value <= prev_value - _SUFFICIENT_DECREASE * predicted_decrease:
                self.point, self.settled = (
                    prev_point + step / 3,
                    predicted_decrease <= self._tolerance * prev_value,
                )
                return
            if (curvature := step @ grad_diff) > 0:
                self._history.append((step, grad_diff, curvature))
            if precondition and predicted_decrease > _LONG_STEP_THRESHOLD * value:
                self._history.clear()
        self._accepted = self.point, value, gradient
        direction = self._divided_by_hessian(gradient, precondition or self._scaled)
        self.point, self.settled = (
            self.point - direction,
            gradient @ direction <= self._tolerance * value,
        )

    def _divided_by_hessian(
        self, vector: np.ndarray, precondition: Preconditioner
    ) -> np.ndarray:
        alphas = []
        for step, grad_diff, curvature in reversed(self._history):
            alphas.append(step @ vector / curvature)
            vector = vector - alphas[-1] * grad_diff
        vector = precondition(vector)
        for step, grad_diff, curvature in self._history:
            vector = vector + (alphas.pop() - grad_diff @ vector / curvature) * step
        return vector

    def _scaled(self, vector: np.ndarray) -> np.ndarray:
        """Apply the default scaling: unit length for the first step, then the latest curvature estimate."""
        if not self._history:
            return vector / (np.linalg.norm(vector) or 1.0)
        _, grad_diff, curvature = self._history[-1]
        return vector * curvature / (grad_diff @ grad_diff)
