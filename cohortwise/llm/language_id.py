"""Identify the language of documents with a byte-level bidirectional GRU.

The full text is processed in consecutive windows. The network predicts language probabilities for every byte, and
these are mean-pooled over the text to give the document's probabilities.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, when

from cohortwise.llm import ragged
from cohortwise.llm.batches import flatten_bytes, map_chunks, with_computed_columns
from cohortwise.llm.columns import column, text_of
from cohortwise.llm.gru import PADDING, BiGru, train
from cohortwise.operators.frames import (
    collect_bounded,
    derive_columns,
    create_local_table,
    summarize,
)
from cohortwise.sources.storage import read_json, write_json

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Baseline hidden units and training steps, suitable for up to _FEW_LANGUAGES languages.
_FEW_LANGUAGES, _FEW_UNITS, _FEW_STEPS = 4, 8, 200
_TRAINING_WINDOWS = 128
_LABELLED_WINDOWS = 512


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    network: BiGru
    window: int

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        text_col: str = "text",
        label_col: str = "lang",
        sample_docs: int = 8000,
        units: int | None = None,
        window: int = 64,
        steps: int | None = None,
        seed: int = 42,
    ) -> Self:
        """Train on a hash-based sample of at most ``sample_docs`` distinct texts, split equally across languages.

        Windows are sampled at random offsets, and batches are class-balanced regardless of language frequency.
        By default, ``units`` (per direction) and ``steps`` scale with the number of languages. Rows with a null
        label or no letters are dropped; if none remain, the model has no languages. Raises ``TooManyRowsError``
        if there are more than ``MAX_LANGUAGES`` distinct labels.
        """
        labelled = labelled.select(
            _text_if_has_letter(text_col).alias("text"),
            column(label_col).cast("string").alias("label"),
        )
        labelled = labelled.filter("label IS NOT NULL AND text != ''")
        counts_df = summarize(
            labelled, ["label"], n_texts="approx_count_distinct(text)"
        )
        label_counts = dict(collect_bounded(counts_df, "languages", MAX_LANGUAGES))
        scale = math.sqrt(max(len(label_counts) / _FEW_LANGUAGES, 1))
        units = units or round(_FEW_UNITS * scale)
        steps = steps or round(_FEW_STEPS * scale)

        sample = _sample_windows(
            labelled, label_counts, sample_docs, steps * _TRAINING_WINDOWS, window, seed
        )
        languages, class_sizes = np.unique(
            [row.label for row in sample], return_counts=True
        )
        rng = np.random.default_rng(seed)
        network = BiGru.random(units, len(languages), rng)
        if len(languages) > 1:
            windows = pa.array([bytes(row.window) for row in sample])
            network = train(
                network, _balanced_batches(windows, class_sizes, window, rng), steps
            )
        return cls(tuple(languages.tolist()), network, window)

    def transform(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Append ``lang_pred``, its pooled probability ``score``, and ``lang_share``, its fraction of the bytes.

        Null texts and texts without letters get ``und`` and zero scores, as do all texts if the model has no
        languages. Ties are broken alphabetically. Existing columns with these names are overwritten, duplicate rows
        get identical results, and empty input returns no rows. No shuffle is needed, and memory use for a long text
        is only slightly more than its size in bytes.
        """
        schema = "lang_pred string, score double, lang_share double"
        return with_computed_columns(
            docs, _text_if_has_letter(text_col), schema, self._predict
        )

    def save(self, spark: SparkSession, path: str) -> None:
        weights = [param.tolist() for param in self.network]
        write_json(
            spark,
            path,
            {"languages": self.languages, "window": self.window, "weights": weights},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        saved = read_json(spark, path)
        network = BiGru(*(np.array(param, np.float32) for param in saved["weights"]))
        return cls(tuple(saved["languages"]), network, saved["window"])

    def _predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        data, bounds = flatten_bytes(texts)
        window_bounds, text_ids = ragged.split_sequences(bounds, self.window)
        # Column 0 is UNDETERMINED. It stays at zero, so argmax selects it only when no bytes were scored.
        prob_sums, byte_counts = np.zeros((2, len(texts), 1 + len(self.languages)))
        for start in range(
            0, len(text_ids) if self.languages else 0, _LABELLED_WINDOWS
        ):
            batch = slice(start, start + _LABELLED_WINDOWS)
            probs = self.network.label(
                _padded_windows(
                    data,
                    window_bounds[:-1][batch],
                    window_bounds[1:][batch],
                    self.window,
                )
            )
            is_top_label = (probs == probs.max(axis=1, keepdims=True)) & (probs > 0)
            np.add.at(prob_sums[:, 1:], text_ids[batch], probs.sum(axis=0).T)
            np.add.at(
                byte_counts[:, 1:],
                text_ids[batch],
                is_top_label.sum(axis=0, dtype=np.int32).T,
            )
        best_idx = (np.arange(len(texts)), prob_sums.argmax(axis=1))
        n_bytes = np.maximum(np.diff(bounds), 1)
        predictions = pa.array([UNDETERMINED, *self.languages]).take(best_idx[1])
        return (
            predictions,
            np.minimum(prob_sums[best_idx] / n_bytes, 1),
            byte_counts[best_idx] / n_bytes,
        )


def has_letter(text_col: str = "text") -> Column:
    return text_of(text_col).rlike(r"\p{L}")


def _text_if_has_letter(text_col: str) -> Column:
    return when(has_letter(text_col), text_of(text_col)).otherwise("")


def _sample_windows(
    labelled: DataFrame,
    label_counts: dict[str, int],
    sample_docs: int,
    n_windows: int,
    width: int,
    seed: int,
) -> list[Row]:
    """Sample about ``n_windows`` rows, balanced across labels and sorted by ``label`` and ``window``."""
    quotas = []
    for label, n in label_counts.items():
        n_sampled = min(sample_docs / len(label_counts), n)
        quotas.append(
            (label, n_sampled / n, math.ceil(n_windows / len(label_counts) / n_sampled))
        )
    quotas_df = create_local_table(
        labelled.sparkSession, quotas, "label string, share double, n_windows int"
    ).hint("broadcast")
    hashed_df = derive_columns(
        labelled.join(quotas_df, "label"),
        lot=f"pmod(xxhash64(text, {seed}), 1000000000000)",
    )
    sampled_df = hashed_df.filter("lot / 1e12 < share").select(
        "label", "lot", "n_windows", col("text").cast("binary")
    )

    def extract_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        windows = [
            (label, text[start : start + width])
            for label, text_hash, count, text in zip(*batch.to_pydict().values())
            for start in np.random.default_rng(text_hash)
            .integers(max(len(text) - width, 0) + 1, size=count)
            .tolist()
        ]
        yield pa.record_batch(list(zip(*windows)), ["label", "window"])

    windows_df = map_chunks(
        sampled_df.distinct(), "label string, window binary", extract_windows
    )
    return sorted(
        collect_bounded(windows_df, "training windows", 4 * (n_windows + sample_docs))
    )


def _padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return a byte matrix indexed by (position, window), with each window padded at the end to ``width``."""
    indices = starts + np.arange(width)[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), np.intp(PADDING))


def _balanced_batches(
    windows: pa.Array, class_sizes: np.ndarray, width: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced batches indefinitely from ``windows``, which must be grouped by label.

    About one in four windows is truncated to mimic the last window of a text.
    """
    (data, bounds), class_bounds = flatten_bytes(windows), ragged.bounds_from_lengths(
        class_sizes
    )
    while True:
        labels = rng.integers(len(class_sizes), size=_TRAINING_WINDOWS)
        indices = rng.integers(class_bounds[labels], class_bounds[labels + 1])
        ends = np.minimum(
            bounds[indices + 1],
            bounds[indices] + rng.integers(1, 4 * width, _TRAINING_WINDOWS),
        )
        yield _padded_windows(data, bounds[indices], ends, width), labels
