"""Exact column moments, quantiles and value counts for multiple sharded matrices.

Each function takes ``matrix_of(block, key)``, which returns a block's rows for one key, with NaN for missing values.
"""

from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import partial
from typing import Any

import numpy as np

from cohortwise.operators.blocks import group_positions
from cohortwise.operators.frames import TooManyRowsError
from cohortwise.operators.shards import Shards
from cohortwise.operators.stage import Moments

PROBES_PER_PASS = 200_000
# Collect the remaining candidates once all open ranges together hold at most this many values.
MOST_FETCHED_VALUES = 2_000_000
# Enough for every four-decimal score between -100 and 100.
MAX_DISTINCT_VALUES = 2_000_001
# Margin, in positions of a shard's sorted values, that absorbs rounding of the local and global ranks.
_RANK_SLACK = 4
# Above this many ranges per column, sorting the column is faster than filtering it once per range.
_SMALL_RANGE_COUNT = 8

MatrixGetter = Callable[[Any, Hashable], np.ndarray]
# Maps each key to the column index of each range (ascending) and a matrix with one row of probes per range.
_Probes = dict[Hashable, tuple[np.ndarray, np.ndarray]]


def compute_moments(
    shards: Shards, matrix_of: MatrixGetter, keys: Sequence[Hashable]
) -> dict[Hashable, list[Moments]]:
    """Compute each column's ``Moments`` in a single pass."""
    stats_by_key = shards.reduce_each(
        keys,
        lambda block, key: _compute_block_moments(matrix_of(block, key)),
        _merge_moments,
    )
    return {
        key: [_to_moments(*column) for column in stats.T.tolist()]
        for key, stats in stats_by_key.items()
    }


def _compute_block_moments(matrix: np.ndarray) -> np.ndarray:
    n = (~np.isnan(matrix)).sum(axis=0)
    mean = np.nansum(matrix, axis=0) / np.maximum(n, 1)
    extremes = (
        ufunc.reduce(matrix, axis=0, initial=np.nan) for ufunc in (np.fmin, np.fmax)
    )
    return np.stack([n, mean, np.nansum((matrix - mean) ** 2, axis=0), *extremes])


def _merge_moments(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    n, delta = one[0] + other[0], other[1] - one[1]
    weight = other[0] / np.maximum(n, 1)
    sum_squares = one[2] + other[2] + delta**2 * one[0] * weight
    return np.stack(
        [
            n,
            one[1] + delta * weight,
            sum_squares,
            np.fmin(one[3], other[3]),
            np.fmax(one[4], other[4]),
        ]
    )


def _to_moments(
    n: float, mean: float, sum_squares: float, low: float, high: float
) -> Moments:
    if not n:
        return Moments()
    if low == high:
        mean, sum_squares = low, 0.0
    return Moments(
        int(n),
        mean,
        (sum_squares / (n - 1)) ** 0.5 if n > 1 else None,
        (sum_squares / n) ** 0.5,
        max(-low, high),
    )


def value_counts(
    shards: Shards,
    matrix_of: MatrixGetter,
    keys: Sequence[Hashable],
    limit: int = MAX_DISTINCT_VALUES,
) -> dict[Hashable, np.ndarray]:
    """Return the sorted distinct values (row 0) and their counts (row 1) for a single, already rounded column.

    Raises ``TooManyRowsError`` if any key has more than ``limit`` distinct values.
    """

    def count_block_values(block: Any, key: Hashable) -> np.ndarray:
        values = matrix_of(block, key)
        return np.stack(np.unique(values[~np.isnan(values)], return_counts=True))

    def merge_counts(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        values, counts = np.hstack([one, other])
        distinct, inverse = np.unique(values, return_inverse=True)
        return np.stack([distinct, np.bincount(inverse, counts, len(distinct))])[
            :, : limit + 1
        ]

    counts_by_key = shards.reduce_each(keys, count_block_values, merge_counts)
    if any(key_counts.shape[1] > limit for key_counts in counts_by_key.values()):
        raise TooManyRowsError(f"Expected at most {limit} distinct values.")
    return counts_by_key


def interpolated_quantiles(
    shards: Shards,
    matrix_of: MatrixGetter,
    keys: Sequence[Hashable],
    probabilities: Sequence[float],
) -> dict[Hashable, np.ndarray]:
    """Compute each column's quantiles by linear interpolation at rank 1 + q(n - 1), or NaN if it has no values."""

    def fractional_ranks(counts: np.ndarray) -> np.ndarray:
        return np.outer(counts - 1, probabilities)

    quantiles = {}
    order_stats = order_statistics(
        shards,
        matrix_of,
        keys,
        lambda n: np.hstack(
            [np.floor(fractional_ranks(n)), np.ceil(fractional_ranks(n))]
        ),
    )
    for key, (counts, values) in order_stats.items():
        lower, upper = np.hsplit(values, 2)
        quantiles[key] = lower + (upper - lower) * (fractional_ranks(counts) % 1)
    return quantiles


def equal_count_cuts(
    shards: Shards, matrix_of: MatrixGetter, keys: Sequence[Hashable], parts: int
) -> dict[Hashable, np.ndarray]:
    """Compute the nearest-rank quantiles that split each column into ``parts`` equal-frequency bins."""
    order_stats = order_statistics(
        shards,
        matrix_of,
        keys,
        lambda n: (np.outer(n, np.arange(1, parts)) - 1) // parts,
    )
    return {key: values for key, (_, values) in order_stats.items()}


def order_statistics(
    shards: Shards,
    matrix_of: MatrixGetter,
    keys: Sequence[Hashable],
    rank_fn: Callable[[np.ndarray], np.ndarray],
) -> dict[Hashable, tuple[np.ndarray, np.ndarray]]:
    """Return each column's count and its values at the zero-based ranks that ``rank_fn`` derives from the counts.

    Every rank must be within 2 of a fixed fraction of the count, so that its value is bounded by the minimum and
    maximum of the per-shard values at that fraction. Each pass computes cumulative counts at evenly spaced probes in
    this range, shrinking it by a factor of the probe count, until it holds a single value or all ranges are small
    enough to collect.
    """
    initial_stats = shards.reduce_each(
        keys,
        lambda block, key: _compute_local_bounds(matrix_of(block, key), rank_fn),
        _merge_probe_stats,
    )
    counts = {
        key: stats[0, :, 0].astype(np.int64) for key, stats in initial_stats.items()
    }
    bounds_by_key = {
        key: _RankBounds(rank_fn(counts[key]), lows, highs)
        for key, (_, highs, lows) in initial_stats.items()
    }
    while unresolved := {
        key: bounds for key, bounds in bounds_by_key.items() if bounds.is_open.any()
    }:
        sizes = np.concatenate(
            [bounds.sizes[bounds.is_open] for bounds in unresolved.values()]
        )
        is_last_pass = sizes.sum() <= MOST_FETCHED_VALUES
        n_probes = (
            2 if is_last_pass else np.clip(PROBES_PER_PASS // len(sizes), 16, 512)
        )
        probes = {
            key: (bounds.is_open.nonzero()[0], bounds.probes(n_probes))
            for key, bounds in unresolved.items()
        }
        if is_last_pass:
            for key, values in shards.reduce_each(
                list(probes),
                partial(_get_values_in_ranges, matrix_of, probes),
                _concat_pairwise,
            ).items():
                bounds_by_key[key].settle(*values)
        else:
            stats_by_key = shards.reduce_each(
                list(probes),
                partial(_compute_probe_stats, matrix_of, probes),
                _merge_probe_stats,
            )
            for key, probe_stats in stats_by_key.items():
                bounds_by_key[key].narrow(*probe_stats)
    return {key: (counts[key], bounds_by_key[key].lows) for key in keys}


class _RankBounds:
    """Lower and upper bounds on the target value for each column and rank. Both bounds are observed values.

    After narrowing, ``n_below`` counts the values below each range and ``sizes`` counts the values within it.
    """

    def __init__(self, ranks: np.ndarray, lows: np.ndarray, highs: np.ndarray):
        self.ranks = ranks
        self.lows = lows.copy()
        self.highs = highs.copy()
        self.is_open = lows < highs
        self.n_below = np.zeros(ranks.shape)
        self.sizes = np.full(ranks.shape, np.inf)

    def probes(self, n_probes: int) -> np.ndarray:
        """Return evenly spaced values across each open range, including both endpoints."""
        lows = self.lows[self.is_open, None]
        highs = self.highs[self.is_open, None]
        fractions = np.linspace(0, 1, n_probes)
        interior = (
            np.nan_to_num(lows) * (1 - fractions[1:-1])
            + np.nan_to_num(highs) * fractions[1:-1]
        )
        return np.hstack([lows, interior.clip(lows, highs), highs])

    def narrow(
        self, cum_counts: np.ndarray, floor_values: np.ndarray, next_values: np.ndarray
    ) -> None:
        mask = self.is_open
        range_ids = np.arange(len(cum_counts))
        upper_idx = (cum_counts > self.ranks[mask, None]).argmax(axis=1)
        self.highs[mask] = floor_values[range_ids, upper_idx]
        self.lows[mask] = np.where(
            upper_idx, next_values[range_ids, upper_idx - 1], self.lows[mask]
        )
        self.n_below[mask] = cum_counts[range_ids, upper_idx - 1]
        self.sizes[mask] = cum_counts[range_ids, upper_idx] - self.n_below[mask]
        self.is_open = self.lows < self.highs

    def settle(self, range_ids: np.ndarray, values: np.ndarray) -> None:
        """Select the value at each target rank, given all values in the open ranges."""
        mask = self.is_open
        sizes = self.sizes[self.is_open]
        positions = sizes.cumsum() - sizes + self.ranks[mask] - self.n_below[mask]
        self.lows[mask] = self.highs[mask] = values[
            np.lexsort((values, range_ids))[positions.astype(np.intp)]
        ]
        self.is_open = self.lows < self.highs


def _compute_local_bounds(
    matrix: np.ndarray, rank_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """For each column and rank, return the block's count and its values just above and below the local rank."""
    sorted_columns = (
        np.sort(np.ascontiguousarray(matrix.T))
        if len(matrix)
        else np.full((matrix.shape[1], 1), np.nan)
    )
    counts = np.array(
        [np.searchsorted(values, np.inf, "right") for values in sorted_columns]
    )
    ranks = rank_fn(counts).astype(np.intp)
    max_rank = np.maximum(counts - 1, 0)[:, None]
    bounds = (
        np.take_along_axis(sorted_columns, (ranks + slack).clip(0, max_rank), 1)
        for slack in (_RANK_SLACK, -_RANK_SLACK)
    )
    return np.stack(
        [np.broadcast_to(counts[:, None], ranks.shape), *bounds], dtype=float
    )


def _iter_probed_values(
    matrix: np.ndarray, columns: np.ndarray, probes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of probes, yield the number of column values below its range and the sorted values within it."""
    for column, range_ids in group_positions(columns):
        values = np.ascontiguousarray(matrix[:, column])
        lows = probes[range_ids, 0]
        highs = probes[range_ids, -1]
        if len(range_ids) > _SMALL_RANGE_COUNT:
            values = np.sort(values)
            for start, stop in zip(
                np.searchsorted(values, lows), np.searchsorted(values, highs, "right")
            ):
                yield start, values[start:stop]
        else:
            for low, high in zip(lows, highs):
                yield np.count_nonzero(values < low), np.sort(
                    values[(values >= low) & (values <= high)]
                )


def _compute_probe_stats(
    matrix_of: MatrixGetter, asked: _Probes, block: Any, key: Hashable
) -> np.ndarray:
    """For each range and probe, return the count of values <= the probe and the nearest in-range values <= and > it."""
    stats = np.empty((3, *asked[key][1].shape))
    for range_id, (n_below, values) in enumerate(
        _iter_probed_values(matrix_of(block, key), *asked[key])
    ):
        positions = values.searchsorted(asked[key][1][range_id], "right")
        padded = np.concatenate([[np.nan], values, [np.nan]])
        stats[:, range_id] = (
            n_below + positions,
            padded[positions],
            padded[positions + 1],
        )
    return stats


def _get_values_in_ranges(
    matrix_of: MatrixGetter, asked: _Probes, block: Any, key: Hashable
) -> list[np.ndarray]:
    """Return parallel arrays of range IDs and values, with one entry per value in each range."""
    range_values = [
        values for _, values in _iter_probed_values(matrix_of(block, key), *asked[key])
    ]
    range_ids = np.arange(
        len(range_values), dtype=np.min_scalar_type(len(range_values))
    )
    return [
        range_ids.repeat(list(map(len, range_values))),
        np.concatenate(range_values),
    ]


def _concat_pairwise(
    one: list[np.ndarray], other: list[np.ndarray]
) -> list[np.ndarray]:
    return list(map(np.append, one, other))


def _merge_probe_stats(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.stack(
        [one[0] + other[0], np.fmax(one[1], other[1]), np.fmin(one[2], other[2])]
    )
