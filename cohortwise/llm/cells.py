"""Partition unit vectors into Voronoi cells and find the other cells to probe for each vector's near neighbours.

A vector's *home cell* is the cell of its nearest centroid. Two vectors with different home cells lie on opposite sides
of the hyperplane bisecting those centroids. If they are at most ``r`` apart, their distances to the hyperplane sum to
at most ``r``: both are within ``r``, and one is within ``r / 2``. Either of these probing strategies therefore
co-locates every such pair in one of its two home cells:

- symmetric: a vector probes every cell whose bisecting hyperplane is within ``r / 2``;
- one-sided: a vector probes every lower-numbered cell whose bisecting hyperplane is within ``r``.

The symmetric strategy needs fewer probes when the hyperplanes prune many cells. The one-sided strategy never makes
more comparisons than an all-pairs search.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from cohortwise.llm import ragged

_BATCH_ROWS = 512
_ITERATIONS = 6
_PROBE_SAMPLE_ROWS = 2048
# Allows for rounding error in double-precision dot products of unit vectors.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VoronoiCells:
    """Voronoi cells defined by unit-length centroids (``centres``).

    ``reach_down`` and ``reach_up`` are the maximum hyperplane distances for probing lower- and higher-numbered cells.
    """

    centres: np.ndarray
    reach_down: float
    reach_up: float

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, n_cells: int, threshold: float) -> Self:
        """Fit spherical k-means to a shuffled sample. The sample affects performance, but not which pairs are found."""
        centroids = unit_vectors[:n_cells]
        for _ in range(_ITERATIONS):
            sums = np.zeros_like(centroids)
            for batch in _split_batches(unit_vectors):
                np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            centroids = np.divide(
                sums, norms, out=centroids.copy(), where=norms > _ROUNDING_TOLERANCE
            )
        radius = math.sqrt(2 - 2 * threshold + _ROUNDING_TOLERANCE)
        strategies = cls(centroids, radius, -math.inf), cls(
            centroids, radius / 2, radius / 2
        )
        return min(
            strategies,
            key=lambda cells: len(cells.place(unit_vectors[-_PROBE_SAMPLE_ROWS:])[1]),
        )

    def place(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the home cell IDs, the flattened probe cell IDs (ascending per vector) and their offsets."""
        home_cells, probe_cells, probe_counts = map(
            np.concatenate, zip(*map(self._place_part, _split_batches(unit_vectors)))
        )
        return home_cells, probe_cells, ragged.bounds_from_lengths(probe_counts)

    def _place_part(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        similarities = unit_vectors @ self.centres.T
        cell_ids = np.arange(len(self.centres))
        home_cells = similarities.argmax(axis=1)
        centroid_distances = np.sqrt(
            2 + _ROUNDING_TOLERANCE - 2 * self.centres[home_cells] @ self.centres.T
        )
        probe_radii = np.where(
            cell_ids < home_cells[:, None], self.reach_down, self.reach_up
        )
        probe_mask = (
            similarities.max(axis=1, keepdims=True) - similarities
            <= probe_radii * centroid_distances + _ROUNDING_TOLERANCE
        )
        probe_mask &= cell_ids != home_cells[:, None]
        return (
            home_cells,
            probe_mask.nonzero()[1].astype(np.int16),
            probe_mask.sum(axis=1),
        )


def _split_batches(unit_vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(unit_vectors, range(_BATCH_ROWS, len(unit_vectors), _BATCH_ROWS))
