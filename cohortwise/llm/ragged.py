"""Helpers for ragged arrays: variable-length sequences where sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

import numpy as np


def bounds_from_lengths(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions(bounds: np.ndarray) -> np.ndarray:
    """Return each value's position within its sequence."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty sequence."""
    totals = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(bounds) > 0
    totals[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal rows."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def unique_and_duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one occurrence of each distinct value, and all occurrences of duplicated values."""
    order = np.argsort(values)
    runs = run_bounds(values[order])
    is_first, is_duplicate = np.zeros((2, len(values)), bool)
    is_first[order[runs[:-1]]] = True
    is_duplicate[order[np.repeat(np.diff(runs) > 1, np.diff(runs))]] = True
    return is_first, is_duplicate


def split_sequences(
    bounds: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split sequences into chunks of at most ``max_length`` values. Return the chunks' bounds and sequence ids."""
    chunk_ranges = bounds_from_lengths(-(-np.diff(bounds) // max_length))
    sequence_ids = segment_ids(chunk_ranges)
    return (
        np.append(
            bounds[sequence_ids] + positions(chunk_ranges) * max_length, bounds[-1]
        ),
        sequence_ids,
    )
