"""A linear-chain conditional random field (Lafferty, McCallum and Pereira 2001), vectorized over sequence batches."""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np

from cohortwise.llm import ragged


class SequenceBatch(NamedTuple):
    """A batch of concatenated sequences, delimited by the offsets in ``bounds``.

    Each position has a few feature IDs (``features``) and a transition type from the previous position (``links``).
    """

    features: np.ndarray
    links: np.ndarray
    bounds: np.ndarray

    def steps(self) -> list[np.ndarray]:
        """Return the flat indices of all sequences grouped by time step, starting from the second step."""
        positions = ragged.positions(self.bounds)
        return np.split(
            np.argsort(positions, kind="stable"), np.bincount(positions).cumsum()
        )[1:-1]

    def ends(self) -> np.ndarray:
        return self.bounds[1:][np.diff(self.bounds) > 0] - 1


class LinearChainCrf(NamedTuple):
    """CRF parameters: emission weights per feature and label, and transition weights per type and label pair.

    The first position of a sequence is scored as if the previous label were 0.
    """

    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def zeros(cls, n_features: int, n_links: int, n_labels: int) -> Self:
        return cls(
            np.zeros((n_features, n_labels)), np.zeros((n_links, n_labels, n_labels))
        )

    @property
    def weights(self) -> np.ndarray:
        return np.concatenate([self.emissions.ravel(), self.transitions.ravel()])

    def with_weights(self, weights: np.ndarray) -> Self:
        emissions, transitions = np.split(weights, [self.emissions.size])
        return type(self)(
            emissions.reshape(self.emissions.shape),
            transitions.reshape(self.transitions.shape),
        )

    def best_labels(self, batch: SequenceBatch) -> np.ndarray:
        """Return the most probable labels for each sequence by Viterbi decoding. Ties resolve to the lower label."""
        scores, steps = self._scores(batch), batch.steps()
        path_scores = _forward(scores, steps, np.maximum.reduce)[:, :, None] + scores
        labels = path_scores.max(axis=1).argmax(axis=1)
        backpointers = path_scores.argmax(axis=1)
        for step in reversed(steps):
            labels[step - 1] = backpointers[step, labels[step]]
        return labels

    def loss_and_gradient(self, batch: SequenceBatch, labels: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood of the labels, followed by its gradient in the order of ``weights``."""
        scores, steps = self._scores(batch), batch.steps()
        path_scores = _forward(scores, steps, np.logaddexp.reduce)[:, :, None] + scores
        log_beta = np.zeros(scores.shape[:2])
        for step in reversed(steps):
            log_beta[step - 1] = np.logaddexp.reduce(
                scores[step] + log_beta[step, None, :], axis=2
            )
        path_scores += log_beta[:, None, :]
        log_normalizers = np.logaddexp.reduce(
            np.logaddexp.reduce(path_scores, axis=1), axis=1
        )

        gold_indices = (
            np.arange(len(labels)),
            np.roll(labels, 1) * (ragged.positions(batch.bounds) > 0),
            labels,
        )
        score_grad = np.exp(path_scores - log_normalizers[:, None, None])
        score_grad[gold_indices] -= 1
        features = batch.features.ravel()
        n_fields = batch.features.shape[1]
        emission_grad = [
            np.bincount(features, grad.repeat(n_fields), len(self.emissions))
            for grad in score_grad.sum(axis=1).T
        ]
        transition_grad = np.zeros_like(self.transitions)
        np.add.at(transition_grad, batch.links, score_grad)
        loss = log_normalizers[batch.ends()].sum() - scores[gold_indices].sum()
        return np.concatenate(
            [[loss], np.transpose(emission_grad).ravel(), transition_grad.ravel()]
        )

    def _scores(self, batch: SequenceBatch) -> np.ndarray:
        """Return the score of every (previous label, current label) pair at each position."""
        emission_scores = sum(
            self.emissions.take(feature_ids, axis=0) for feature_ids in batch.features.T
        )
        return self.transitions[batch.links] + emission_scores[:, None, :]


def _forward(
    scores: np.ndarray, steps: list[np.ndarray], reduce_fn: Callable
) -> np.ndarray:
    """Run the forward pass, returning the reduced score of all path prefixes for each position and previous label."""
    log_alpha = np.full(scores.shape[:2], -np.inf)
    log_alpha[:, 0] = 0
    for step in steps:
        log_alpha[step] = reduce_fn(
            log_alpha[step - 1, :, None] + scores[step - 1], axis=1
        )
    return log_alpha
