"""Remove duplicate passages from a corpus, detected by Rabin-Karp hashes of fixed-length word windows.

1. Each task hashes every window of its texts and resolves duplicates within its own chunk. It emits one record
   per distinct window, so even a passage that appears in a third of all documents does not cause bucket skew.
2. Spark groups the records by hash, and every window with a matching hash is marked as a duplicate.
3. Spark groups the marked windows by document and merges them into maximal intervals.
4. The intervals are joined back to the documents and removed from the text.

Two independent hashes identify a window: one selects its bucket and the other is compared within that bucket. Buckets
hold about a million windows at any corpus size, so the false positive probability per window is about 1e-13.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    when,
    xxhash64,
)

from cohortwise.llm import ragged
from cohortwise.llm.batches import to_binary_array, chunk_slices, flatten_bytes
from cohortwise.llm.columns import column, text_of
from cohortwise.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    HashPartitioner,
    columns_to_numpy,
    map_to_shuffle_blocks,
)
from cohortwise.llm.words import TokenizedTexts, rolling_hashes, splitmix64
from cohortwise.operators.joins import lookup_join, temp_column_name

SPANS_TYPE = "array<struct<start: int, end: int>>"
_BUCKET_HASH_BASE = 0xD1342543DE82EF95


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs at another position in the corpus.

    Appends ``n_words``, ``n_removed``, ``removed_spans`` (maximal half-open intervals of word indices) and
    ``kept_text``, the original text minus those words and their trailing whitespace. All occurrences are removed.
    Windows are matched against the input only, so the operation is not idempotent: a second run may remove more.

    Texts shorter than the window are unchanged, and null texts stay null with a word count of 0. Duplicate rows
    count as duplicates of each other. Ids may be null or non-unique: each row is evaluated on its own text.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    key_col = temp_column_name("key")
    result_col = temp_column_name("cut")
    keyed = _with_text_key(docs.drop("removed_spans"), key_col, id_col, text_col)
    buckets = HashPartitioner.for_texts(docs.select(text_of(text_col).alias("text")))
    spans = repeated_spans(
        keyed.select(col(key_col).alias("key"), text_of(text_col).alias("text")),
        window,
        buckets,
    )
    with_spans = lookup_join(
        keyed, spans.toDF(key_col, "removed_spans"), [key_col], "left"
    ).drop(key_col)
    with_spans = with_spans.withColumn(
        "removed_spans", coalesce("removed_spans", array().cast(SPANS_TYPE))
    )

    remove_spans_udf = arrow_udf(
        _remove_spans_from_batches, "n_words bigint, shortened string"
    ).asNondeterministic()
    output_cols = {
        "n_words": col(result_col)["n_words"],
        "n_removed": expr(
            "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
        ),
        "kept_text": coalesce(col(result_col)["shortened"], column(text_col)),
    }
    return (
        with_spans.withColumn(
            result_col, remove_spans_udf(text_of(text_col), "removed_spans")
        )
        .withColumns(output_cols)
        .drop(result_col)
    )


def repeated_spans(
    texts: DataFrame, window: int, buckets: HashPartitioner
) -> DataFrame:
    """Given ``key`` and ``text`` columns, return each key that has duplicate windows and the ``spans`` they cover."""
    windows = map_to_shuffle_blocks(
        texts, partial(_emit_distinct_windows, window=window, buckets=buckets)
    )
    marks = buckets.reduce(
        windows,
        SHUFFLE_BLOCK_SCHEMA,
        partial(_mark_repeats, window=window, buckets=buckets),
    )
    return buckets.reduce(marks, f"key bigint, spans {SPANS_TYPE}", _collect_spans)


def _with_text_key(
    docs: DataFrame, key_col: str, id_col: str, text_col: str
) -> DataFrame:
    """Add a join key for each text: its id if that is a unique integer, which compresses well, or else its hash."""
    duplicate_col = temp_column_name("shared")
    docs = docs.withColumn(key_col, column(id_col).try_cast("bigint"))
    duplicate_ids = (
        docs.groupBy(key_col)
        .agg((count("*") > 1).alias(duplicate_col))
        .filter(duplicate_col)
    )
    unique_id = when(col(duplicate_col).isNull(), col(key_col))
    keyed = lookup_join(docs, duplicate_ids, [key_col], "left").withColumn(
        key_col, coalesce(unique_id, xxhash64(text_of(text_col)))
    )
    return keyed.drop(duplicate_col)


def _emit_distinct_windows(
    chunk: pa.RecordBatch, window: int, buckets: HashPartitioner
) -> Iterator[pa.RecordBatch]:
    """Emit one record per distinct window and one per interval that is duplicated within the chunk.

    ``settled`` is the length in words for interval records and 0 for window records.
    """
    words = TokenizedTexts.of(chunk["text"])
    window_bounds = ragged.bounds_from_lengths(
        np.maximum(np.diff(words.bounds) - window + 1, 0)
    )
    text_ids = ragged.segment_ids(window_bounds)
    starts = ragged.positions(window_bounds)
    word_hashes = words.hashes()
    word_offsets = words.bounds[text_ids] + starts
    hashes = rolling_hashes(word_hashes, word_offsets, word_offsets + window)
    keys = chunk["key"].to_numpy()[text_ids]

    is_first, is_duplicate = ragged.unique_and_duplicate_masks(hashes)
    dup_keys, dup_starts, dup_ends = _merge_intervals(
        keys[is_duplicate], starts[is_duplicate], starts[is_duplicate] + window
    )
    distinct_offsets = word_offsets[is_first]
    bucket_hashes = rolling_hashes(
        word_hashes, distinct_offsets, distinct_offsets + window, _BUCKET_HASH_BASE
    )
    records = {
        "hash": np.append(hashes[is_first], np.zeros(len(dup_keys), np.uint64)),
        "key": np.append(keys[is_first], dup_keys),
        "start": np.append(starts[is_first], dup_starts).astype(np.int32),
        "settled": np.append(
            np.zeros(len(distinct_offsets), np.int32),
            (dup_ends - dup_starts).astype(np.int32),
        ),
    }
    yield buckets.send(
        np.append(bucket_hashes, splitmix64(dup_keys.view(np.uint64))), records
    )


def _mark_repeats(
    records: pa.Table, window: int, buckets: HashPartitioner
) -> pa.RecordBatch:
    hashes, keys, starts, span_lengths = columns_to_numpy(
        records, "hash", "key", "start", "settled"
    )
    is_duplicate = span_lengths > 0
    is_duplicate[~is_duplicate] = ragged.unique_and_duplicate_masks(
        hashes[~is_duplicate]
    )[1]
    keys = keys[is_duplicate]
    starts = starts[is_duplicate]
    span_lengths = span_lengths[is_duplicate]
    marks = {
        "key": keys,
        "start": starts,
        "length": np.where(span_lengths > 0, span_lengths, window),
    }
    return buckets.send(splitmix64(keys.view(np.uint64)), marks)


def _collect_spans(marks: pa.Table) -> pa.RecordBatch:
    keys, starts, lengths = columns_to_numpy(marks, "key", "start", "length")
    keys, starts, ends = _merge_intervals(keys, starts, starts + lengths)
    key_bounds = ragged.run_bounds(keys)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.record_batch(
        {
            "key": keys[key_bounds[:-1]],
            "spans": pa.ListArray.from_arrays(key_bounds, spans),
        }
    )


def _merge_intervals(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals for each key. The result is sorted by key and start."""
    order = np.lexsort((starts, keys))
    keys = keys[order]
    starts = starts[order]
    ends = ends[order]
    # Offset each key's intervals past the previous key's so that a single running maximum works for all keys.
    key_offsets = np.cumsum(ragged.run_starts(keys)) << 32
    running_max_end = np.maximum.accumulate(ends + key_offsets)
    group_starts = np.flatnonzero(
        starts + key_offsets > np.append(-1, running_max_end)[:-1]
    )
    return (
        keys[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )


def _remove_spans_from_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for chunk in chunk_slices(texts):
            yield _remove_spans(texts[chunk], spans[chunk])


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text's word count and the text with its spans removed, or null if it has no spans."""
    data, bounds = flatten_bytes(texts)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    after_boundary = np.append(True, is_whitespace)
    after_boundary[bounds] = True
    word_starts = np.append(
        np.flatnonzero(after_boundary[:-1] & ~is_whitespace), len(data)
    )
    word_bounds = np.searchsorted(word_starts, bounds)

    n_spans = spans.value_lengths().to_numpy()
    span_bounds = ragged.bounds_from_lengths(n_spans)
    text_ids = ragged.segment_ids(span_bounds)
    byte_starts, byte_ends = (
        word_starts[word_bounds[text_ids] + field.to_numpy()]
        for field in spans.flatten().flatten()
    )
    byte_ends = np.minimum(byte_ends, bounds[text_ids + 1])
    run_lengths = np.diff(
        np.concatenate(
            [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(data)]]
        )
    )
    retained_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    cleaned = to_binary_array(
        retained_bytes,
        bounds - ragged.bounds_from_lengths(byte_ends - byte_starts)[span_bounds],
    )
    changed_texts = (
        cleaned.take(pa.array(np.arange(len(texts)), mask=n_spans == 0))
        .cast(pa.binary())
        .view(pa.string())
    )
    return pa.StructArray.from_arrays(
        [np.diff(word_bounds), changed_texts], ["n_words", "shortened"]
    )
