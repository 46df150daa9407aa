"""Find periodic runs (tandem repeats) in a text and collapse each to a single repetition.

Adjacent suffix array entries are merged in decreasing order of longest common prefix (LCP), like edges in Kruskal's
algorithm. After the merges of length l, each set holds the positions of one sequence of l words. Two positions that
a merge makes adjacent in their set, q <= l words apart, start a span of l + q words that has smallest period q and
cannot be extended to the right. It is a run if it cannot be extended to the left either.

Texts are processed independently, so no shuffle is needed. A text of n words takes O(n log^2 n) time in the worst case.
"""

from bisect import bisect, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortwise.llm import ragged
from cohortwise.llm.batches import with_computed_columns
from cohortwise.llm.columns import text_of
from cohortwise.llm.suffixes import lcp_array, suffix_array
from cohortwise.llm.words import TokenizedTexts

_RESULT_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed_text string"
_PAGE_SIZE = 1024


@dataclass(frozen=True)
class RunThresholds:
    """A run has at least ``min_words`` words and is at least ``min_repeats`` periods long."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2 or self.min_words < 1:
            raise ValueError("A run needs at least two repeats and one word.")

    def shortest(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)

    @property
    def least_overlap(self) -> int:
        """The minimum overlap, in words, between a run and itself shifted by one period."""
        return min(
            self.shortest(period) - period for period in range(1, self.min_words + 1)
        )


def collapse_periodic_runs(
    docs: DataFrame, rule: RunThresholds = RunThresholds(), text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed_text`` for each text, replacing any columns with those names.

    A run is a maximal span of words with smallest ``period`` q. ``runs`` lists all that satisfy ``rule``, including
    nested and overlapping ones, sorted by ``start`` (a zero-based word index) and then period. A word is dropped if
    it lies in any run after that run's first q words; the remaining words are joined by single spaces.

    A null or blank text has no words, no runs and an empty collapsed text. Duplicate rows get the same result, and
    empty input returns no rows. Each text is processed whole, using about 150 bytes of memory per word.
    """
    return with_computed_columns(
        docs, text_of(text_col), _RESULT_SCHEMA, partial(_collapse_chunk, rule)
    )


def _collapse_chunk(
    rule: RunThresholds, texts: pa.Array
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    words = TokenizedTexts.of(texts)
    starts, lengths, periods = _find_runs(words, rule)
    run_bounds = np.searchsorted(starts, words.bounds)
    word_indices = starts - words.bounds[ragged.segment_ids(run_bounds)]
    runs = pa.StructArray.from_arrays(
        [word_indices, lengths, periods], ["start", "length", "period"]
    )

    size = len(words.codes) + 1
    coverage_deltas = np.bincount(starts + periods, minlength=size) - np.bincount(
        starts + lengths, minlength=size
    )
    is_kept = coverage_deltas.cumsum()[:-1] == 0
    kept_bounds = ragged.bounds_from_lengths(is_kept)[words.bounds]
    kept_words = pa.ListArray.from_arrays(
        kept_bounds, words.vocabulary.take(words.codes[is_kept])
    )
    return (
        np.diff(words.bounds),
        pa.ListArray.from_arrays(run_bounds, runs),
        pc.binary_join(kept_words, b" "),
    )


def _find_runs(words: TokenizedTexts, rule: RunThresholds) -> np.ndarray:
    """Return the runs' start offsets in the flattened words, lengths and periods, sorted by start and then period."""
    # Give each text a disjoint symbol range and its own end sentinel, so that no match spans or pairs different texts.
    n_symbols = len(words.vocabulary) + 1
    text_indices = np.arange(len(words.bounds))
    symbols = np.insert(
        ragged.segment_ids(words.bounds) * n_symbols + words.codes,
        words.bounds,
        text_indices * n_symbols - 1,
    )
    starts, periods, lengths = (
        np.array(sorted(_find_runs_by_union_find(symbols, rule)), np.int64)
        .reshape(-1, 3)
        .T
    )
    return np.stack(
        [
            starts - np.searchsorted(words.bounds + text_indices, starts),
            lengths,
            periods,
        ]
    )


def _find_runs_by_union_find(
    symbols: np.ndarray, rule: RunThresholds
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, period and length of each run."""
    suffixes = suffix_array(symbols)
    lcps = lcp_array(symbols, suffixes)
    edges = np.flatnonzero(lcps >= rule.least_overlap)
    # Skip sets whose positions are all preceded by the same word: neither they nor their subsets can start a run.
    final_set_bounds = ragged.run_bounds(edges - np.arange(len(edges)))
    is_left_diverse = (
        ragged.sums(
            symbols[suffixes[edges] - 1] != symbols[suffixes[edges - 1] - 1],
            final_set_bounds,
        )
        > 0
    )
    edges = edges[is_left_diverse[ragged.segment_ids(final_set_bounds)]]
    edges = edges[np.argsort(-lcps[edges], kind="stable")]

    union_find = _PositionUnionFind()
    for left, right, lcp in zip(
        suffixes[edges - 1].tolist(), suffixes[edges].tolist(), lcps[edges].tolist()
    ):
        for start, next_start in union_find.join(left, right):
            period = next_start - start
            if (
                lcp + period >= rule.shortest(period)
                and symbols[start - 1] != symbols[next_start - 1]
            ):
                yield start, period, lcp + period


class _SortedPositions:
    """A sorted set of integers, stored in small pages to keep insertions cheap."""

    def __init__(self, place: int):
        self.size = 1
        self._pages = [[place]]
        self._page_starts = []

    def __iter__(self) -> Iterator[int]:
        return chain.from_iterable(self._pages)

    def around(self, place: int) -> tuple[float, float]:
        """Return the predecessor and successor of a position that is not in the set."""
        page_index = bisect(self._page_starts, place)
        page = self._pages[page_index]
        index = bisect(page, place)
        next_page_start = (
            self._page_starts[page_index]
            if page_index < len(self._page_starts)
            else inf
        )
        return page[index - 1] if index else -inf, (
            page[index] if index < len(page) else next_page_start
        )

    def add(self, place: int) -> None:
        page_index = bisect(self._page_starts, place)
        page = self._pages[page_index]
        insort(page, place)
        self.size += 1
        if len(page) == 2 * _PAGE_SIZE:
            self._pages[page_index : page_index + 1] = (
                page[:_PAGE_SIZE],
                page[_PAGE_SIZE:],
            )
            self._page_starts.insert(page_index, page[_PAGE_SIZE])


class _PositionUnionFind:
    """A union-find structure that keeps each set's positions sorted. Every position starts as a singleton."""

    def __init__(self):
        self._parents: dict[int, int] = {}
        self._members: dict[int, _SortedPositions] = {}

    def join(self, left: int, right: int) -> list[tuple[int, int]]:
        """Merge the smaller set into the larger and return the pairs of positions that become adjacent."""
        small_root, large_root = self._root(left), self._root(right)
        small_set, large_set = (
            self._members.pop(root, None) or _SortedPositions(root)
            for root in (small_root, large_root)
        )
        if small_set.size > large_set.size:
            small_root, large_root, small_set, large_set = (
                large_root,
                small_root,
                large_set,
                small_set,
            )
        positions = [-inf, *small_set, inf]
        adjacent_pairs = []
        for prev_position, position, next_position in zip(
            positions, positions[1:], positions[2:]
        ):
            predecessor, successor = large_set.around(position)
            if predecessor > prev_position:
                adjacent_pairs.append((predecessor, position))
            if successor < next_position:
                adjacent_pairs.append((position, successor))
            large_set.add(position)
        self._parents[small_root], self._members[large_root] = large_root, large_set
        return adjacent_pairs

    def _root(self, place: int) -> int:
        while place in self._parents:
            place = self._parents[place]
        return place
