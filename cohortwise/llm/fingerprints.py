"""Fingerprint documents with weighted MinHash, using consistent weighted sampling (Ioffe, 2010).

A document is a bag of words, lowercased (ASCII only) and weighted by count. Each sample selects one word and a
quantised level below that word's weight, using gamma and uniform draws that depend only on the word. Two documents
produce the same sample with a probability equal to their generalised Jaccard similarity: the sum of the per-word
minimum weights divided by the sum of the per-word maximum weights.
"""

from collections.abc import Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
)

from cohortwise.functions.expressions import quote
from cohortwise.llm import ragged
from cohortwise.llm.batches import with_computed_columns
from cohortwise.llm.columns import text_of
from cohortwise.llm.words import TokenizedTexts, hash_values, splitmix64

SAMPLE_DIGITS = 8
# These limit the size of the random draw arrays. The second keeps them within the CPU cache.
_SAMPLES_PER_BATCH = 32
_TERMS_PER_BATCH = 1024


def fingerprint_texts(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    samples: int = 64,
    seed: int = 42,
) -> DataFrame:
    """Append fingerprint columns of ``samples`` samples, eight hexadecimal digits per sample, without a shuffle.

    ``columns`` maps each text column to its output column, by default ``text`` to ``fingerprint``. A fingerprint
    depends only on the text's word counts and the seed, so identical texts have the same fingerprint in any table.
    Null texts and texts without words get an all-zero fingerprint, which matches no other.
    """
    if samples < 1:
        raise ValueError("A fingerprint needs at least one sample.")
    columns = columns or {"text": "fingerprint"}

    def compute_fingerprints(rows: pa.StructArray) -> list[pa.Array]:
        texts = pa.concat_arrays(rows.flatten()).dictionary_encode()
        signatures = weighted_minhash(
            TokenizedTexts.of(texts.dictionary, lower=True), samples, seed
        )
        fingerprints = pa.array(
            [signature.tobytes().hex() for signature in signatures.astype("<u4")]
        )
        return [
            fingerprints.take(indices)
            for indices in np.split(texts.indices.to_numpy(), len(columns))
        ]

    schema = ", ".join(f"{quote(name)} string" for name in columns.values())
    return with_computed_columns(
        docs, struct(*map(text_of, columns)), schema, compute_fingerprints
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, an unbiased estimate of the texts' similarity."""

    def samples_match(start: Column) -> Column:
        return substring(left.cast("binary"), start, SAMPLE_DIGITS) == substring(
            right.cast("binary"), start, SAMPLE_DIGITS
        )

    starts = sequence(lit(1), octet_length(left), lit(SAMPLE_DIGITS))
    return array_size(F.filter(starts, samples_match)) / array_size(starts)


def weighted_minhash(tokens: TokenizedTexts, samples: int, seed: int) -> np.ndarray:
    """Return signatures of shape (text, sample), where each entry hashes the selected word and its level."""
    bounds, term_ids, term_hashes, log_weights = _weighted_terms(tokens)
    sources = np.stack(
        [
            splitmix64(term_hashes, 5 * seed + stream).astype(np.uint32)
            for stream in range(5)
        ]
    )
    multipliers = np.random.default_rng(seed).integers(
        2**32, size=(5, 1, samples), dtype=np.uint32
    ) | np.uint32(1)
    non_empty = np.flatnonzero(np.diff(bounds))
    signatures = np.zeros((len(bounds) - 1, samples), np.uint64)
    for sample_start in range(0, samples if len(term_ids) else 0, _SAMPLES_PER_BATCH):
        sample_slice = slice(sample_start, sample_start + _SAMPLES_PER_BATCH)
        draw_samples = partial(
            _sample_keys_and_levels, multipliers=multipliers[:, :, sample_slice]
        )
        keys = np.empty(
            (len(term_hashes), multipliers[:, :, sample_slice].shape[2]), np.float32
        )
        for start in range(0, len(keys), _TERMS_PER_BATCH):
            term_slice = slice(start, start + _TERMS_PER_BATCH)
            keys[term_slice], _ = draw_samples(
                sources[:, term_slice, None], log_weights[term_slice, None]
            )
        term_ids_by_text = (
            term_ids[start:end]
            for start, end in pairwise(bounds.tolist())
            if end > start
        )
        selected = np.stack(
            [ids[keys.take(ids, axis=0).argmin(axis=0)] for ids in term_ids_by_text]
        )
        _, levels = draw_samples(sources[:, selected], log_weights[selected])
        signatures[non_empty, sample_slice] = splitmix64(
            term_hashes[selected] + levels.astype(np.uint64)
        )
    return signatures


def _weighted_terms(
    tokens: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-text bounds, the term ids they delimit, and each term's word hash and log weight.

    A *term* is a (word, weight) pair, and its draws are shared by every text in the chunk that contains it. Each
    text's terms are sorted by hash so that ties are broken deterministically.
    """
    hashes, ranks = np.unique(hash_values(tokens.vocabulary), return_inverse=True)
    occurrences = np.sort(ragged.segment_ids(tokens.bounds) << 32 | ranks[tokens.codes])
    run_bounds = ragged.run_bounds(occurrences)
    distinct = occurrences[run_bounds[:-1]]
    encoded = pa.array(
        np.diff(run_bounds) << 32 | distinct & 0xFFFFFFFF
    ).dictionary_encode()
    weights, word_ids = np.divmod(encoded.dictionary.to_numpy(), 2**32)
    bounds = np.searchsorted(distinct, np.arange(len(tokens.bounds)) << 32)
    return (
        bounds,
        encoded.indices.to_numpy(),
        hashes[word_ids],
        np.log(weights).astype(np.float32),
    )


def _sample_keys_and_levels(
    sources: np.ndarray, log_weights: np.ndarray, multipliers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampling key and level for each term and sample. A text selects the term with the smallest key.

    Each word has five independent 32-bit hashes in ``sources``. Multiplying them by a sample's odd multipliers gives
    five independent uniform draws: two for each of Ioffe's Gamma(2, 1) variables ``r`` and ``c``, and one for ``beta``.
    """
    uniform = (
        ((sources * multipliers) >> np.uint32(9)).view(np.int32).astype(np.float32)
    )
    uniform += 0.5
    uniform *= 2.0**-23
    r = -np.log(uniform[0] * uniform[1])
    c = -np.log(uniform[2] * uniform[3])
    beta = uniform[4]
    levels = np.floor(log_weights / r + beta)
    return np.log(c) - r * (levels - beta + 1), levels
