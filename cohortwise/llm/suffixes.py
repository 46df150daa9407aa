"""Suffix array and longest common prefix (LCP) array construction for integer sequences.

The sequence must have at least two symbols and end with a unique sentinel.
"""

import numpy as np

from cohortwise.llm import ragged


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, using prefix doubling that re-sorts only tied suffixes."""
    n = len(symbols)
    order = np.argsort(symbols)
    ranks = np.empty(n, np.int64)
    active_indices = np.arange(n)
    keys = symbols[order]
    prefix_len = 1
    while True:
        is_first = ragged.run_starts(keys)
        ranks[order[active_indices]] = np.maximum.accumulate(active_indices * is_first)
        active_indices = active_indices[~(is_first & np.append(is_first[1:], True))]
        if not len(active_indices):
            return order
        tied_suffixes = order[active_indices]
        keys = ranks[tied_suffixes] * n + ranks[tied_suffixes + prefix_len]
        key_order = np.argsort(keys)
        order[active_indices], keys, prefix_len = (
            tied_suffixes[key_order],
            keys[key_order],
            2 * prefix_len,
        )


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the length of each suffix's longest common prefix with the previous suffix in sorted order.

    If the same symbol precedes both, their LCP is one less than that of the suffixes starting at that symbol. Only the
    other (irreducible) pairs are compared, and their LCPs sum to O(n log n)
    (Kärkkäinen, Manzini and Puglisi 2009).
    """
    first_symbols = symbols[order]
    prev_symbols = symbols[order - 1]
    pairs = np.flatnonzero(
        (first_symbols[1:] == first_symbols[:-1])
        & (prev_symbols[1:] != prev_symbols[:-1])
    )
    match_ends = np.arange(len(symbols))
    match_ends[order[pairs + 1]] += _match_lengths(
        symbols, order[pairs], order[pairs + 1]
    )
    return np.maximum.accumulate(match_ends)[order] - order


def _match_lengths(
    symbols: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP lengths of suffix pairs that share their first symbol, comparing blocks of doubling size."""
    lengths, active_pairs, matched_len = (
        np.empty(len(left_starts), np.int64),
        np.arange(len(left_starts)),
        1,
    )
    while len(active_pairs):
        offsets = np.arange(matched_len, 2 * matched_len)
        left, right = (
            symbols.take(starts[active_pairs, None] + offsets, mode="clip")
            for starts in (left_starts, right_starts)
        )
        mismatches = left != right
        lengths[active_pairs] = matched_len + mismatches.argmax(axis=1)
        active_pairs, matched_len = (
            active_pairs[~mismatches.any(axis=1)],
            2 * matched_len,
        )
    return lengths
