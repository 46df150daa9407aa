"""NumPy inference and training for a bidirectional GRU that labels every byte of a window.

Arrays have the direction on the first axis and the batch of windows on the last, so each time step is a few large
vectorised operations. The gates use hard sigmoids, which are much cheaper than logistic sigmoids.
"""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

PADDING = 256
_GATE_SLOPE = 0.25
# Saturates the update gate at zero, so that padding leaves the hidden state unchanged.
_CLOSED_GATE_LOGIT = -1e4


class BiGru(NamedTuple):
    """Bidirectional GRU weights. The gate axis holds the update gates, reset gates and candidates, in that order.

    The shapes are ``inputs`` (direction, byte, gate), ``recurrent`` (direction, gate, unit), ``outputs``
    (direction, label, unit) and ``bias`` (label, 1).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, units: int, n_labels: int, rng: np.random.Generator, dtype=np.float32
    ) -> Self:
        inputs = rng.normal(0, 0.3, (2, PADDING + 1, 3 * units))
        inputs[:, :, :units] -= 1
        inputs[:, PADDING, :units] = _CLOSED_GATE_LOGIT
        recurrent = rng.normal(0, 0.5 / units**0.5, (2, 3 * units, units))
        outputs = rng.normal(0, 0.3, (2, n_labels, units))
        return cls(
            *(
                weights.astype(dtype)
                for weights in (inputs, recurrent, outputs, np.zeros((n_labels, 1)))
            )
        )

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Return (position, label, window) probabilities for (position, window) bytes, with zeros at padding."""
        return self._probabilities(self._states(windows), windows)

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> Self:
        """Compute the gradient of the mean per-byte cross-entropy using backpropagation through time."""
        cache, units = [], self.recurrent.shape[2]
        states = self._states(windows, cache)
        mask = windows != PADDING
        d_logits = self._probabilities(states, windows)
        d_logits[:, labels, np.arange(len(labels))] -= mask
        d_logits = np.stack([d_logits, d_logits[::-1]]) / int(mask.sum())
        d_state_from_outputs = self.outputs.mT[:, None] @ d_logits

        d_state = np.zeros_like(states[:, 0])
        d_recurrent = np.zeros_like(self.recurrent)
        d_input_proj = np.empty((2, len(windows), 3 * units, len(labels)), states.dtype)
        for step in reversed(range(len(windows))):
            prev_state, gates, candidate_hidden_proj, candidate = cache[step]
            update, reset = gates[:, :units], gates[:, units:]
            d_state += d_state_from_outputs[:, step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_gates = np.concatenate(
                [
                    d_state * (candidate - prev_state),
                    d_candidate * candidate_hidden_proj,
                ],
                axis=1,
            )
            d_gates *= _GATE_SLOPE
            d_gates *= (gates > 0) & (gates < 1)
            d_input_proj[:, step] = np.concatenate([d_gates, d_candidate], axis=1)
            d_hidden_proj = np.concatenate([d_gates, d_candidate * reset], axis=1)
            d_recurrent += d_hidden_proj @ prev_state.mT
            d_state = d_state * (1 - update) + self.recurrent.mT @ d_hidden_proj

        d_inputs = np.empty_like(self.inputs)
        for direction, byte_ids in enumerate((windows.ravel(), windows[::-1].ravel())):
            for gate in range(3 * units):
                d_inputs[direction, :, gate] = np.bincount(
                    byte_ids, d_input_proj[direction, :, gate].ravel(), PADDING + 1
                )
        return type(self)(
            d_inputs,
            d_recurrent,
            (d_logits @ states.mT).sum(1),
            d_logits[0].sum((0, 2))[:, None],
        )

    def _states(self, windows: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return (direction, step, unit, window) hidden states. The backward direction starts at the last byte."""
        units = self.recurrent.shape[2]
        embeddings = self.inputs.reshape(-1, 3 * units)
        input_ids = np.stack([windows, windows[::-1] + PADDING + 1], axis=1)
        states = np.empty((2, len(windows), units, windows.shape[1]), embeddings.dtype)
        state = np.zeros_like(states[:, 0])
        for step, step_ids in enumerate(input_ids):
            input_proj = embeddings.take(step_ids, axis=0, mode="clip").mT
            hidden_proj = self.recurrent @ state
            gates = hidden_proj[:, : 2 * units]
            gates += input_proj[:, : 2 * units]
            gates *= _GATE_SLOPE
            gates += 0.5
            np.minimum(np.maximum(gates, 0, out=gates), 1, out=gates)
            candidate = gates[:, units:] * hidden_proj[:, 2 * units :]
            candidate += input_proj[:, 2 * units :]
            np.tanh(candidate, out=candidate)
            if cache is not None:
                cache.append((state, gates, hidden_proj[:, 2 * units :], candidate))
            state = np.add(
                state, gates[:, :units] * (candidate - state), out=states[:, step]
            )
        return states

    def _probabilities(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        forward, backward = self.outputs[:, None] @ states
        scores = forward + backward[::-1] + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (windows != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores


def train(
    network: BiGru,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.05,
) -> BiGru:
    """Train a copy of the network on ``steps`` (windows, labels) batches with Adam and linear learning rate decay."""
    network = BiGru(*map(np.copy, network))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (windows, labels) in zip(range(1, steps + 1), batches):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(
            network, network.gradient(windows, labels), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-7)
    return network
