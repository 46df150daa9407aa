"""A backtracking SentencePiece encoder and a decoder, both matching the library's output.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair, re-merged from its
characters, yields the same two pieces. The encoder therefore needs no priority queue over the text. It takes the
longest piece found by an Aho-Corasick automaton, tries shorter ones while the candidate is incompatible with the
previous piece, and backtracks when none fits. A bitfield marks failed positions so that none is retried, which
keeps the running time linear in the text length.
"""

import re
import weakref
from array import array
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortwise.llm import ragged
from cohortwise.llm.batches import to_binary_array, flatten_bytes, with_computed_columns
from cohortwise.llm.columns import column, text_of
from cohortwise.llm.piece_model import CONTROL, NORMAL, UNKNOWN, PieceModel, valid_text

WORD_CACHE_SIZE = 300_000
PAIR_CACHE_SIZE = 150_000
_ID_DTYPE = np.dtype("<u4")
_NO_PIECE = -1


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Append ``token_ids``, wrapped in BOS and EOS ids, and their count ``n_tokens``. No shuffle is needed.

    The ids are an array or, if ``packed``, one binary value of little-endian unsigned 32-bit integers. With
    ``decoded``, the same pass also appends ``decoded_text``, as ``decode_ids`` would.
    A null or empty text gives only the BOS and EOS ids. Each row is encoded independently and in full.
    """
    get_encoder, get_decoder = (
        _broadcast_with_worker_cache(docs.sparkSession, cls, model)
        for cls in (BacktrackingEncoder, Decoder)
    )

    def encode(texts: pa.Array) -> Iterator[pa.Array | np.ndarray]:
        encoded = pa.array(
            map(get_encoder().encode, texts.cast(pa.binary()).to_pylist()), pa.binary()
        )
        data, bounds = flatten_bytes(encoded)
        ids = data.view(_ID_DTYPE)
        bounds = bounds // _ID_DTYPE.itemsize
        yield encoded if packed else pa.ListArray.from_arrays(bounds, ids)
        yield np.diff(bounds)
        if decoded:
            yield get_decoder().decode(ids, bounds)

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    return with_computed_columns(
        docs,
        text_of(text_col),
        f"{schema}, decoded_text string" if decoded else schema,
        encode,
    )


def decode_ids(
    df: DataFrame, model: PieceModel, ids_col: str = "token_ids"
) -> DataFrame:
    """Append ``decoded_text`` for token ids in either format produced by ``encode_texts``.

    A null sequence decodes to an empty string. A null or out-of-vocabulary id decodes as the unknown piece.
    """
    get_decoder = _broadcast_with_worker_cache(df.sparkSession, Decoder, model)

    def decode(ids: pa.Array) -> tuple[pa.Array]:
        if pa.types.is_list(ids.type):
            bounds = ragged.bounds_from_lengths(
                ids.value_lengths().fill_null(0).to_numpy()
            )
            return (
                get_decoder().decode(
                    ids.flatten().fill_null(_NO_PIECE).to_numpy(), bounds
                ),
            )
        data, bounds = flatten_bytes(ids.fill_null(b""))
        return (
            get_decoder().decode(data.view(_ID_DTYPE), bounds // _ID_DTYPE.itemsize),
        )

    return with_computed_columns(df, column(ids_col), "decoded_text string", decode)


def _broadcast_with_worker_cache[T](
    spark: SparkSession, factory: Callable[[PieceModel], T], model: PieceModel
) -> Callable[[], T]:
    """Broadcast a model and return a getter that calls ``factory`` once per Python worker and caches the result."""
    broadcast = spark.sparkContext.broadcast({"model": tuple(model)})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(PieceModel(*broadcast.value["model"]))
        return broadcast.value["built"]

    return get_or_create


class _MethodCache(dict):
    """Memoizes a method by argument. When full, it evicts the newer half, since frequent keys tend to appear early.

    It holds a weak reference to the method's instance, so a worker can free both as soon as their job finishes.
    """

    def __init__(self, method: Callable, capacity: int):
        self.function = method.__func__
        self.owner = weakref.ref(method.__self__)
        self.capacity = capacity

    def __missing__(self, key):
        if len(self) >= self.capacity:
            for _ in range(self.capacity // 2):
                self.popitem()
        result = self[key] = self.function(self.owner(), key)
        return result


class _WordCache(_MethodCache):
    """A cache that skips long words. They rarely recur, and skipping them bounds the memory per entry."""

    LONGEST = 32

    def __missing__(self, word: str):
        return (
            self.function(self.owner(), word)
            if len(word) > self.LONGEST
            else _MethodCache.__missing__(self, word)
        )


class BacktrackingEncoder:
    def __init__(self, model: PieceModel):
        self.model = model
        ids = model.mergeable()
        self.scores = {piece: model.scores[piece_id] for piece, piece_id in ids.items()}
        self.lengths = [len(piece) for piece in model.pieces]
        self.alphabet = frozenset("".join(ids))
        self.byte_ids = model.byte_ids()
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.shorter = [_NO_PIECE] * len(model.pieces)
        for piece, piece_id in ids.items():
            self.automaton.add_word(piece, piece_id)
            prefixes = (piece[:end] for end in range(len(piece) - 1, 0, -1))
            self.shorter[piece_id] = next(
                (ids[prefix] for prefix in prefixes if prefix in ids), _NO_PIECE
            )
        self.automaton.make_automaton()
        # Splitting here is safe: no piece spans a word and its trailing spaces, or an out-of-vocabulary newline.
        self.split = re.compile(
            " *[^ ]+| +" if "\n" in self.alphabet else " *[^ \n]+| +|\n"
        ).findall
        self.begin, self.end = (
            array("I", [piece_id]).tobytes()
            for piece_id in (model.begin_id, model.end_id)
        )
        self.encoded = _WordCache(self._encode_word, WORD_CACHE_SIZE)
        self.compatible = _MethodCache(self._are_compatible, PAIR_CACHE_SIZE)

    def encode(self, text: bytes) -> bytes:
        """Encode a UTF-8 text as packed token ids."""
        words = self.split(self.model.normalize(text))
        return self.begin + b"".join(map(self.encoded.__getitem__, words)) + self.end

    def _encode_word(self, word: str) -> bytes:
        if self.alphabet.issuperset(word):
            return array("I", self._backtrack(word)).tobytes()
        ids = array("I")
        for in_alphabet, characters in groupby(word, self.alphabet.__contains__):
            run = "".join(characters)
            ids.extend(
                self._backtrack(run)
                if in_alphabet
                else map(self.byte_ids.get, run.encode())
            )
        return ids.tobytes()

    def _backtrack(self, text: str) -> list[int]:
        """Return the piece ids for a text whose characters are all in the vocabulary."""
        lengths = self.lengths
        prefix_ids = self.shorter
        compatible = self.compatible
        # Matches are ordered by end position, so the last match for each start is the longest.
        longest_match = [_NO_PIECE] * len(text)
        for last_index, piece_id in self.automaton.iter(text):
            longest_match[last_index + 1 - lengths[piece_id]] = piece_id
        failed = bytearray(len(text) // 8 + 1)
        stack = [_NO_PIECE]
        position = 0
        piece_id = longest_match[0]
        while True:
            end = position + lengths[piece_id]
            if (
                not failed[end >> 3] >> (end & 7) & 1
                and compatible[stack[-1], piece_id]
            ):
                stack.append(piece_id)
                if end == len(text):
                    return stack[1:]
                position, piece_id = end, longest_match[end]
                continue
            while prefix_ids[piece_id] == _NO_PIECE:
                failed[position >> 3] |= 1 << (position & 7)
                piece_id = stack.pop()
                position -= lengths[piece_id]
            piece_id = prefix_ids[piece_id]

    def _are_compatible(self, pair: tuple[int, int]) -> bool:
        """Check whether re-merging two pieces' characters reproduces them. A text's first piece is checked alone."""
        expected = [
            self.model.pieces[piece_id] for piece_id in pair if piece_id != _NO_PIECE
        ]
        symbols = list("".join(expected))
        while True:
            scores = [
                self.scores.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-np.inf)
            if best_score == -np.inf:
                return symbols == expected
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


class Decoder:
    def __init__(self, model: PieceModel):
        self.kinds = np.array(model.kinds, np.int8)
        self.unknown_id = model.kinds.index(UNKNOWN)
        surfaces = [
            piece.encode() if kind == NORMAL else b""
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        initial_surfaces = [
            surface.removeprefix(model.prefix.encode()) for surface in surfaces
        ]
        surfaces[self.unknown_id] = initial_surfaces[self.unknown_id] = (
            model.unknown_surface.encode()
        )
        # A control id terminates a byte sequence, so a UTF-8 continuation byte after it decodes as an invalid byte.
        byte_ids = model.byte_ids()
        self.after_control = np.arange(len(surfaces))
        for byte, piece_id in byte_ids.items():
            surfaces[piece_id] = initial_surfaces[piece_id] = bytes([byte])
            self.after_control[piece_id] = (
                byte_ids[0xFF] if 0x80 <= byte < 0xC0 else piece_id
            )
        # The second half holds each piece's surface form at the start of a text, without the dummy prefix space.
        self.surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode a batch of id sequences into texts. Control ids produce no output."""
        ids = np.where((ids >= 0) & (ids < len(self.kinds)), ids, self.unknown_id)
        is_control = self.kinds[ids] == CONTROL
        after_control_indices = np.flatnonzero(is_control[:-1]) + 1
        ids[after_control_indices] = self.after_control[ids[after_control_indices]]
        ids = ids[~is_control]
        bounds = bounds - np.searchsorted(np.flatnonzero(is_control), bounds)
        ids[bounds[:-1][np.diff(bounds) > 0]] += len(self.kinds)
        data, piece_bounds = flatten_bytes(self.surfaces.take(ids))
        texts = to_binary_array(data, piece_bounds[bounds])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(map(valid_text, texts.to_pylist()), pa.string())
