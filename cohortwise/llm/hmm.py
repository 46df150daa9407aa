"""A hidden Markov model over integer symbols, with a scaled forward-backward algorithm batched over sequences.

Long sequences are split into *segments* that are processed in parallel. Each segment is first reduced to a transfer
matrix from its first state to the state that follows it, and these matrices propagate the recursions across segment
boundaries. The results match those of the unsplit sequence, while the number of steps is independent of its length.
"""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from cohortwise.llm import ragged

# Added to every expected count so that no sequence has zero probability.
PSEUDOCOUNT = 0.05
SEGMENT_LENGTH = 1024
# A product of this many smoothed probabilities is still far from underflowing a double.
_RESCALE_INTERVAL = 8


class _PackedSegments(NamedTuple):
    """Segments packed in time-major order: ``by_step`` holds all first symbols, then all second symbols and so on.

    Within each slice in ``steps``, segments follow ``order``: those with a successor (``continued``) first, then the
    rest by descending length. ``edges`` holds the segment boundaries in ``symbols``, and ``slots`` maps each symbol
    to its index in ``by_step``.
    """

    symbols: np.ndarray
    edges: np.ndarray
    continued: np.ndarray
    order: np.ndarray
    slots: np.ndarray
    by_step: np.ndarray
    steps: list[slice]

    @classmethod
    def of(cls, symbols: np.ndarray, bounds: np.ndarray, max_length: int) -> Self:
        edges, sequence_ids = ragged.split_sequences(bounds, max_length)
        has_successor = edges[1:] < bounds[sequence_ids + 1]
        order = np.argsort(-(np.diff(edges) + has_successor), kind="stable")
        positions = ragged.positions(edges)
        step_bounds = ragged.bounds_from_lengths(np.bincount(positions))
        slots = step_bounds[positions] + np.repeat(np.argsort(order), np.diff(edges))
        by_step = np.empty(len(symbols), np.intp)
        by_step[slots] = symbols
        steps = [slice(*pair) for pair in pairwise(step_bounds.tolist())]
        return cls(
            symbols, edges, np.flatnonzero(has_successor), order, slots, by_step, steps
        )


class Hmm(NamedTuple):
    """HMM probabilities or expected counts: ``start`` (state), ``transition`` (from, to), ``emission`` (state, symbol)."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(cls, n_states: int, symbol_counts: np.ndarray, seed: int) -> Self:
        """Initialise with sticky transitions and randomly perturbed symbol frequencies, so EM converges quickly."""
        noise = np.random.default_rng(seed).gamma(
            2, 0.5, (n_states, len(symbol_counts))
        )
        transition = 1 + 20 * n_states * np.eye(n_states)
        return cls(
            np.ones(n_states), transition, noise * symbol_counts / n_states
        ).normalized()

    def normalized(self) -> Self:
        """Convert expected counts to smoothed probabilities (the Baum-Welch M-step)."""
        smoothed = (counts + PSEUDOCOUNT for counts in self)
        return type(self)(
            *(counts / counts.sum(axis=-1, keepdims=True) for counts in smoothed)
        )

    def log10_likelihoods(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        segment_length: int = SEGMENT_LENGTH,
    ) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        segments = _PackedSegments.of(symbols, bounds, segment_length)
        priors, _ = self._across_cuts(segments)
        scales = self._forward(
            self.emission.take(segments.by_step, axis=1), segments.steps, priors
        )
        return ragged.sums(np.log10(scales)[segments.slots], bounds)

    def expected_counts(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        segment_length: int = SEGMENT_LENGTH,
    ) -> tuple[Self, float]:
        """Return the expected counts (the Baum-Welch E-step) and total log10 likelihood of non-empty sequences."""
        segments = _PackedSegments.of(symbols, bounds, segment_length)
        priors, backward_message = self._across_cuts(segments)
        state_probs = self.emission.take(segments.by_step, axis=1)
        scales = self._forward(state_probs, segments.steps, priors)
        transition_sums = np.zeros_like(self.transition)
        for step in reversed(segments.steps):
            step_probs = state_probs[:, step]
            n_continuing = backward_message.shape[1]
            transition_sums += step_probs[:, :n_continuing] @ backward_message.T
            beta = np.ones_like(step_probs)
            beta[:, :n_continuing] = self.transition @ backward_message
            backward_message = (
                self.emission.take(segments.by_step[step], axis=1) * beta / scales[step]
            )
            step_probs *= beta
        start_counts = state_probs[:, segments.steps[0]] @ ~np.isin(
            segments.order, segments.continued + 1
        )
        emission_counts = np.stack(
            [
                np.bincount(segments.by_step, probs, self.emission.shape[1])
                for probs in state_probs
            ]
        )
        return (
            type(self)(
                start_counts, transition_sums * self.transition, emission_counts
            ),
            np.log10(scales).sum(),
        )

    def _forward(
        self, probs: np.ndarray, steps: list[slice], prior: np.ndarray
    ) -> np.ndarray:
        """Convert emission probabilities to scaled forward probabilities in place, and return the scaling factors.

        Each scaling factor is the probability of a symbol given the preceding symbols.
        """
        scales = np.empty(probs.shape[1])
        for step in steps:
            alpha = probs[:, step]
            alpha *= prior[:, : alpha.shape[1]]
            alpha /= alpha.sum(axis=0, out=scales[step])
            prior = self.transition.T @ alpha
        return scales

    def _across_cuts(self, segments: _PackedSegments) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward messages at segment boundaries, indexed by (state, segment in packed order).

        The forward message is the distribution of a segment's first state given all earlier symbols. The backward
        message, only for segments with a successor, is the scaled probability of all later symbols given the next state.
        """
        chained = np.union1d(segments.continued, segments.continued + 1)
        transfers = dict(
            zip(
                chained.tolist(),
                self._transfers(
                    segments.symbols,
                    segments.edges[chained],
                    segments.edges[chained + 1],
                ),
            )
        )
        priors = np.tile(self.start, (len(segments.order), 1))
        backward_messages = np.ones_like(priors)
        for index in segments.continued.tolist():
            forward = priors[index] @ transfers[index]
            priors[index + 1] = forward / forward.sum()
        for index in reversed(segments.continued.tolist()):
            backward = transfers[index + 1] @ backward_messages[index + 1]
            backward_messages[index] = backward / (priors[index + 1] @ backward)
        return priors[segments.order].T, backward_messages[segments.continued].T

    def _transfers(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return (segment, first state, next state) transfer matrices: segment likelihoods up to a per-segment factor.

        A short segment is padded with emissions of probability 1. This is safe because it ends its sequence, so the
        next state is marginalised out.
        """
        n_states = len(self.start)
        product = np.repeat(np.eye(n_states)[:, :, None], len(starts), axis=2)
        buffer = np.empty_like(product)
        emission = np.column_stack([self.emission, np.ones(n_states)])
        positions = starts + np.arange((ends - starts).max(initial=0))[:, None]
        for step, step_symbols in enumerate(
            np.where(positions < ends, symbols.take(positions, mode="clip"), -1)
        ):
            if step % _RESCALE_INTERVAL == 0:
                product /= product.sum(axis=(0, 1))
            product *= emission.take(step_symbols, axis=1)[:, None]
            np.matmul(
                self.transition.T,
                product.reshape(n_states, -1),
                out=buffer.reshape(n_states, -1),
            )
            product, buffer = buffer, product
        return product.T
