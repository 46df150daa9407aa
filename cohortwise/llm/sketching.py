"""Shingle sets, fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

from cohortwise.llm import ragged
from cohortwise.llm.words import TokenizedTexts, rolling_hashes, splitmix64

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = np.uint64(40)
_SHINGLES_PER_BATCH = 8192


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct shingles, as sorted 64-bit hashes."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        words = TokenizedTexts.of(texts, lower=True)
        n_words = np.diff(words.bounds)
        bounds = ragged.bounds_from_lengths(
            np.maximum(n_words - width + 1, n_words > 0)
        )
        text_ids = ragged.segment_ids(bounds)
        starts = words.bounds[text_ids] + ragged.positions(bounds)
        hashes = rolling_hashes(
            words.hashes(),
            starts,
            np.minimum(starts + width, words.bounds[text_ids + 1]),
        )
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_first = ragged.run_starts(text_ids, hashes)
        return cls(hashes[is_first], ragged.bounds_from_lengths(is_first)[bounds])

    def overlaps(self, other: Self) -> np.ndarray:
        """Return pairwise intersection sizes, indexed by (own set, other set), by multiplying incidence matrices."""
        _, left_ids, right_ids = np.intersect1d(
            self._index[0], other._index[0], assume_unique=True, return_indices=True
        )
        counts = np.zeros((len(self.bounds) - 1, len(other.bounds) - 1), np.int64)
        for start in range(0, len(left_ids), _SHINGLES_PER_BATCH):
            batch = slice(start, start + _SHINGLES_PER_BATCH)
            counts += (
                self._holding(left_ids[batch]).T @ other._holding(right_ids[batch])
            ).astype(np.int64)
        return counts

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The inverted index, as (distinct shingles, posting list bounds, set ids)."""
        order = np.argsort(self.hashes)
        runs = ragged.run_bounds(self.hashes[order])
        return (
            self.hashes[order[runs[:-1]]],
            runs,
            ragged.segment_ids(self.bounds)[order],
        )

    def _holding(self, shingle_ids: np.ndarray) -> np.ndarray:
        """Return the (shingle, set) incidence matrix for the given entries of the inverted index."""
        _, posting_bounds, set_ids = self._index
        row_bounds = ragged.bounds_from_lengths(
            posting_bounds[shingle_ids + 1] - posting_bounds[shingle_ids]
        )
        rows = ragged.segment_ids(row_bounds)
        matrix = np.zeros((len(shingle_ids), len(self.bounds) - 1), np.float32)
        matrix[
            rows,
            set_ids[posting_bounds[shingle_ids][rows] + ragged.positions(row_bounds)],
        ] = 1
        return matrix


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the shingles of a single text as unhashed tuples of words."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def minhash_sketch(sets: ShingleSets, n_bins: int) -> np.ndarray:
    """Compute a (set, bin) sketch matrix. Two sets match in a bin with probability equal to their Jaccard similarity.

    Each round hashes every shingle to one bin and to a value greater than any from earlier rounds, and each bin keeps
    its minimum. A set is complete once all its bins are filled, which takes one round for a large set. Round
    ``n_bins + i`` assigns every shingle to bin ``i``, so all bins are eventually filled. The fraction of matching bins
    is concentrated at least as tightly as with independent MinHash functions.
    """
    lengths = np.diff(sets.bounds)
    sketches = np.full((len(lengths), n_bins), _EMPTY_BIN)
    active_sets = np.flatnonzero(lengths)
    hashes = sets.hashes
    row_offsets = ragged.segment_ids(sets.bounds) * n_bins
    for round_idx in range(2 * n_bins):
        if not len(active_sets):
            break
        rehashed = splitmix64(hashes, round_idx)
        bins = (
            (rehashed >> _VALUE_BITS).view(np.int64) * n_bins >> 24
            if round_idx < n_bins
            else round_idx - n_bins
        )
        values = np.uint64(round_idx) << _VALUE_BITS | rehashed & (
            np.uint64(1) << _VALUE_BITS
        ) - np.uint64(1)
        np.minimum.at(sketches.ravel(), row_offsets + bins, values)
        has_empty_bin = sketches[active_sets].max(axis=1) == _EMPTY_BIN
        is_active = np.repeat(has_empty_bin, lengths[active_sets])
        active_sets = active_sets[has_empty_bin]
        hashes = hashes[is_active]
        row_offsets = row_offsets[is_active]
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per (set, band), hashed from the band's index and bin values."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for bins in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        keys = splitmix64(keys) + bins
    return splitmix64(keys).view(np.int64)


def choose_lsh_bands(
    similarity: float, max_miss_rate: float, min_bands: int = 32
) -> tuple[int, int]:
    """Return the band count and the most bins per band for a false negative rate of at most ``max_miss_rate``.

    A false negative is a pair with the given ``similarity`` that shares no band.
    """
    n_bands = min_bands
    while (1 - similarity) ** n_bands > max_miss_rate:
        n_bands *= 2
    return n_bands, max(
        bins
        for bins in range(1, 17)
        if (1 - similarity**bins) ** n_bands <= max_miss_rate
    )
