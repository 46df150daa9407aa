"""Tokenize a chunk of texts into dictionary-encoded words and compute Rabin-Karp hashes of word spans."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cohortwise.llm import ragged

# The base must be odd to be invertible modulo 2^64.
HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Self:
        """Split texts on ASCII whitespace. ``lower`` lowercases ASCII letters only."""
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if lower else texts
        )
        words = word_lists.flatten().cast(pa.binary())
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            ragged.bounds_from_lengths(non_empty)[word_lists.offsets.to_numpy()],
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word, in order."""
        return hash_values(self.vocabulary)[self.codes]


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return a seeded 64-bit hash of each value, using the SplitMix64 finalizer with its published constants."""
    mixed = values + np.uint64((seed + 1) * HASH_BASE % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def rolling_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = HASH_BASE
) -> np.ndarray:
    """Return the polynomial hash of each word span, modulo 2^64, in constant time per span.

    A span's hash is the difference of two prefix hashes, multiplied by an inverse power of the base to remove the
    dependence on its start position.
    """
    powers = np.full(len(word_hashes), base, np.uint64).cumprod()
    inverse_powers = np.full(
        len(word_hashes), pow(base, -1, 2**64), np.uint64
    ).cumprod()
    prefix_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * powers, out=prefix_hashes[1:])
    return (prefix_hashes[ends] - prefix_hashes[starts]) * inverse_powers[starts]
