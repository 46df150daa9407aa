"""Count SentencePiece tokens with vectorized BPE merges, without materializing token id sequences.

The distinct pre-tokens of a chunk are concatenated into one symbol array. Each iteration applies the lowest-ranked
merge of every pre-token in the same array operations and drops the pre-tokens that have no merges left. The
remaining symbols are the tokens.
"""

from functools import lru_cache, partial
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortwise.llm import ragged
from cohortwise.llm.batches import to_binary_array, flatten_bytes, with_computed_columns
from cohortwise.llm.columns import text_of
from cohortwise.llm.piece_model import PieceModel

# Pre-tokens per merge batch, small enough for the working arrays to fit in the CPU cache.
MERGE_BATCH_SIZE = 8192
LONG_PRE_TOKEN_LENGTH = 256
_NO_MERGE = 2**30


def count_tokens(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Append ``n_bytes`` (UTF-8) and ``n_tokens`` columns, excluding BOS and EOS tokens. Does not shuffle.

    Both are 0 for null or empty text. Special token strings are treated as plain text. Each row is counted
    independently and without truncation.
    """
    count_fn = partial(_count_chunk, model=model, merges=MergeTable.of(model))
    return with_computed_columns(
        docs, text_of(text_col), "n_bytes bigint, n_tokens bigint", count_fn
    )


class MergeTable(NamedTuple):
    """Lookup table of all BPE merges, each of which combines two pieces into one.

    ``ranks`` and ``results`` are aligned with ``pairs`` and end in a sentinel entry for unmergeable pairs. An
    out-of-vocabulary character is encoded as ``n_pieces`` plus its byte length and counts as one token per byte.
    """

    n_pieces: int
    characters: pd.Index
    character_ids: np.ndarray
    pairs: pd.Index
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, model: PieceModel) -> Self:
        piece_ids = model.mergeable()
        char_ids = {
            ord(piece): piece_id
            for piece, piece_id in piece_ids.items()
            if len(piece) == 1
        }
        merges = {
            piece_ids[piece[:split]] << 32 | piece_ids[piece[split:]]: piece_id
            for piece, piece_id in piece_ids.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_ids and piece[split:] in piece_ids
        }
        results = np.array(list(merges.values()))
        ranks = np.unique(np.negative(model.scores), return_inverse=True)[1][results]
        return cls(
            len(model.pieces),
            pd.Index(list(char_ids)),
            np.array(list(char_ids.values())),
            pd.Index(list(merges)),
            np.append(ranks, _NO_MERGE),
            np.append(results, 0),
        )

    def symbols(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        char_idx = self.characters.get_indexer(code_points)
        n_bytes = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[char_idx < 0], side="right"
        )
        symbols = self.character_ids[char_idx]
        symbols[char_idx < 0] = self.n_pieces + n_bytes
        return symbols

    def survivors(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Apply all merges to non-empty sequences and return a boolean mask of the token start positions."""
        is_start = np.ones(len(symbols), bool)
        symbols, source_idx, lengths = (
            symbols.copy(),
            np.arange(len(symbols)),
            np.diff(bounds),
        )
        merges = self._find(symbols, np.roll(symbols, -1))
        merges[bounds[1:] - 1] = -1
        while len(lengths):
            # Pack the position into the low bits so that rank ties resolve to the leftmost pair.
            best = np.minimum.reduceat(
                self.ranks[merges] << 32 | np.arange(len(symbols)), bounds[:-1]
            )
            active = best >> 32 != _NO_MERGE
            pos = best[active] & 0xFFFFFFFF
            symbols[pos] = self.results[merges[pos]]
            is_start[source_idx[pos + 1]] = False

            merges[pos] = -1
            left = pos[pos > bounds[:-1][active]]
            right = pos[pos + 2 < bounds[1:][active]]
            merges[left - 1] = self._find(symbols[left - 1], symbols[left])
            merges[right] = self._find(symbols[right], symbols[right + 2])

            keep = np.repeat(active, lengths)
            keep[pos + 1] = False
            keep = np.flatnonzero(keep)
            symbols = symbols[keep]
            source_idx = source_idx[keep]
            merges = merges[keep]
            lengths = lengths[active] - 1
            bounds = ragged.bounds_from_lengths(lengths)
        return is_start

    def long_survivors(self, symbols: np.ndarray) -> np.ndarray:
        """Like ``survivors``, but process one long sequence window by window to avoid quadratic run time.

        Each window overlaps the last few tokens before it. If the first of those is unchanged after merging, no
        merge crosses its start and the earlier tokens remain valid. Otherwise, retry with twice the overlap.
        """

        @lru_cache(maxsize=64)
        def find_token_starts(window_bytes: bytes) -> np.ndarray:
            window = np.frombuffer(window_bytes, symbols.dtype)
            return np.flatnonzero(self.survivors(window, np.array([0, len(window)])))

        starts = [0]
        for end in range(
            LONG_PRE_TOKEN_LENGTH,
            len(symbols) + LONG_PRE_TOKEN_LENGTH,
            LONG_PRE_TOKEN_LENGTH,
        ):
            overlap = 4
            while True:
                n_kept = max(len(starts) - overlap, 0)
                new_starts = (
                    starts[n_kept]
                    + find_token_starts(symbols[starts[n_kept] : end].tobytes())
                ).tolist()
                if n_kept == 0 or new_starts[:2] == starts[n_kept : n_kept + 2]:
                    break
                overlap *= 2
            starts[n_kept:] = new_starts
        return np.isin(np.arange(len(symbols)), starts)

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token. Pre-tokens must be non-empty."""
        symbols = self.symbols(flatten_bytes(pre_tokens)[0].tobytes().decode())
        lengths = pc.utf8_length(pre_tokens).to_numpy()
        bounds = ragged.bounds_from_lengths(lengths)
        is_short = lengths <= LONG_PRE_TOKEN_LENGTH
        short_mask = np.repeat(is_short, lengths)
        is_start = np.empty(len(symbols), bool)
        is_start[short_mask] = self.survivors(
            symbols[short_mask], ragged.bounds_from_lengths(lengths[is_short])
        )
        for start, end in zip(bounds[:-1][~is_short], bounds[1:][~is_short]):
            is_start[start:end] = self.long_survivors(symbols[start:end])
        return ragged.sums(is_start * np.maximum(symbols - self.n_pieces, 1), bounds)

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left << 32 | right)


def _count_chunk(
    texts: pa.Array, model: PieceModel, merges: MergeTable
) -> tuple[pa.Array, np.ndarray]:
    data, bounds = flatten_bytes(
        pa.array(map(model.normalize, texts.cast(pa.binary()).to_pylist()), pa.string())
    )
    # Pre-tokens begin at the start of each text and at the first space after a word. No piece spans these boundaries.
    is_space = data == 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary)
    pre_tokens = (
        to_binary_array(data, starts).view(pa.large_string()).dictionary_encode()
    )
    distinct = pre_tokens.dictionary
    counts = np.zeros(len(distinct), np.int64)
    for offset in range(0, len(distinct), MERGE_BATCH_SIZE):
        counts[offset : offset + MERGE_BATCH_SIZE] = merges.count(
            distinct[offset : offset + MERGE_BATCH_SIZE]
        )
    return pc.binary_length(texts), ragged.sums(
        counts[pre_tokens.indices.to_numpy()], np.searchsorted(starts, bounds)
    )
