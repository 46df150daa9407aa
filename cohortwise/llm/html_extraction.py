"""Extract the main text of web pages, removing menus, footers, sidebars, notices, adverts, forms and comments.

A page is a sequence of leaf blocks, each labelled as content or boilerplate. A linear-chain conditional random field
(CRF) scores label sequences using features of each block's text and ancestors and the tree distance between adjacent
blocks. Training sums the gradient over labelled pages in Spark, and inference runs Viterbi decoding without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import partial
from itertools import compress
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from cohortwise.llm.batches import map_chunks, with_computed_columns
from cohortwise.llm.columns import column, text_of
from cohortwise.llm.crf import LinearChainCrf, SequenceBatch
from cohortwise.llm.html_blocks import Page, parse_page
from cohortwise.llm.html_features import N_FEATURES, N_TRANSITION_TYPES, featurize_pages
from cohortwise.llm.html_layouts import generate_page
from cohortwise.models.lbfgs import LbfgsOptimizer
from cohortwise.operators.frames import create_local_table, spread, summarize
from cohortwise.operators.shards import PickledFunction, Shards, KeyedSums
from cohortwise.protocol import SEED
from cohortwise.sources.storage import checkpoint, read_json, write_json

TRAINING_PAGES = 2400
PAGES_PER_SHARD = 400
MAX_ITERATIONS = 300
_TOLERANCE = 1e-3
_MAX_FILLER_WORD_LENGTH = 40


@dataclass(frozen=True)
class MainTextExtractor:
    model: LinearChainCrf

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        l2: float = 1.0,
        html_col: str = "html",
        text_col: str = "main_text",
    ) -> Self:
        """Train on pages labelled with their main text, given as one line per block.

        Every page with a non-null main text is used; see ``synthesize_training_pages`` if there are none. An extractor
        trained on no pages keeps no blocks. ``l2`` is the regularisation strength: half the squared weight norm,
        multiplied by ``l2``, is added to the negative log-likelihood.
        """
        train_df = labelled.filter(column(text_col).isNotNull()).select(
            text_of(html_col), text_of(text_col)
        )
        train_df = checkpoint(
            train_df.toDF("html", "main_text").withColumn(
                "page_no", monotonically_increasing_id()
            )
        )
        shards = Shards.of(
            train_df,
            "page_no",
            max(math.ceil(train_df.count() / PAGES_PER_SHARD), 1),
            _labelled_sequences,
        )
        initial_model = LinearChainCrf.zeros(N_FEATURES, N_TRANSITION_TYPES, n_labels=2)
        optimizer = LbfgsOptimizer(initial_model.weights, _TOLERANCE)
        objective = PickledFunction(_loss_and_gradient, initial_model)
        for _ in range(MAX_ITERATIONS):
            weights = optimizer.point
            loss_and_grad = shards.sum(objective.given(weights))[()]
            optimizer.advance(
                loss_and_grad[0] + l2 * weights @ weights / 2,
                loss_and_grad[1:] + l2 * weights,
            )
            if optimizer.settled:
                break
        shards.discard()
        return cls(initial_model.with_weights(optimizer.point))

    def transform(self, pages: DataFrame, html_col: str = "html") -> DataFrame:
        """Add each page's main ``text``, ``n_blocks`` and ``n_kept_blocks``, replacing any columns with those names.

        The text contains the kept blocks in document order, one per line, with character references decoded and
        whitespace collapsed. A null or empty page, or one without an article, gets an empty text. Ties between
        labellings are broken in favour of dropping a block. Duplicate rows get the same text, and empty input returns
        no rows. Each page is parsed in memory, which takes about 30 times its size if it is all markup.
        """
        schema = "text string, n_blocks bigint, n_kept_blocks bigint"
        return with_computed_columns(
            pages, text_of(html_col), schema, partial(_extract_main_text, self.model)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(
            spark,
            path,
            {name: weights.tolist() for name, weights in self.model._asdict().items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            LinearChainCrf(
                **{
                    name: np.array(weights)
                    for name, weights in read_json(spark, path).items()
                }
            )
        )


def synthesize_training_pages(
    pages: DataFrame,
    n_pages: int = TRAINING_PAGES,
    seed: int = SEED,
    id_col: str = "page_id",
    html_col: str = "html",
) -> DataFrame:
    """Generate about ``n_pages`` synthetic training pages (``html``, ``main_text``) from an unlabelled crawl.

    Each one renders the words of a sampled page in a random layout. Pages are sampled and deduplicated by id, and
    reused if the sample is small. The sample always includes a blank page, so even an empty crawl yields a model.
    """
    hashed = pages.select(
        xxhash64(lit(seed), column(id_col)).alias("draw"),
        text_of(html_col).alias("text"),
    )
    hashed = hashed.filter(pmod("draw", max(pages.count(), 1)) < n_pages)
    hashed = hashed.union(
        create_local_table(pages.sparkSession, [(seed, "")], hashed.schema)
    )
    sample = checkpoint(summarize(hashed, ["draw"], text="max(text)"))
    n_layouts = max(round(n_pages / sample.count()), 1)

    def synthesize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for page_hash, source in zip(*batch.to_pydict().values()):
            words = [
                word
                for block in parse_page(source).blocks
                for word in block.text.split()
            ]
            words = [word for word in words if len(word) <= _MAX_FILLER_WORD_LENGTH]
            synthetic_pages = (
                generate_page(words, f"{page_hash} {layout_index}")
                for layout_index in range(n_layouts)
            )
            yield pa.record_batch(list(zip(*synthetic_pages)), ["html", "main_text"])

    return map_chunks(
        spread(sample, "draw"), "html string, main_text string", synthesize_batch
    )


def _labelled_sequences(batch: pa.RecordBatch) -> tuple[SequenceBatch, np.ndarray]:
    pages = [parse_page(source) for source in batch["html"].to_pylist()]
    labels = [
        label
        for page, text in zip(pages, batch["main_text"].to_pylist())
        for label in _label_blocks(page, text)
    ]
    return featurize_pages(pages), np.array(labels, np.int64)


def _label_blocks(page: Page, main_text: str) -> list[int]:
    """Label blocks 1 where they align with the main text's lines, so a menu entry that repeats a line still gets 0."""
    labels = [0] * len(page.blocks)
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    matcher = SequenceMatcher(
        None, [block.text for block in page.blocks], lines, autojunk=False
    )
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = [1] * size
    return labels


def _loss_and_gradient(
    blank: LinearChainCrf,
    weights: np.ndarray,
    labelled: tuple[SequenceBatch, np.ndarray],
) -> KeyedSums:
    yield (), blank.with_weights(weights).loss_and_gradient(*labelled)


def _extract_main_text(
    model: LinearChainCrf, sources: pa.Array
) -> tuple[list[str], np.ndarray, list[int]]:
    pages = [parse_page(source) for source in sources.to_pylist()]
    sequences = featurize_pages(pages)
    labels = np.split(model.best_labels(sequences), sequences.bounds[1:-1])
    main_lines = [
        [block.text for block in compress(page.blocks, mask.tolist())]
        for page, mask in zip(pages, labels)
    ]
    return (
        ["\n".join(lines) for lines in main_lines],
        np.diff(sequences.bounds),
        [len(lines) for lines in main_lines],
    )
