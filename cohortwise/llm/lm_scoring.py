"""Score documents with a hidden Markov language model trained on the corpus using Baum-Welch.

Tokens are ASCII-lowercased words, plus one end token per document. States emit *symbols*: each frequent word has
its own symbol, and all other words map to a suffix class. A word's probability within its class is its fraction of
the class's training tokens, and unseen words share a pseudocount of 0.5. The model therefore covers a vocabulary of
any size while only the symbol matrices need to fit on one machine. Word counts stay in a distributed DataFrame.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.functions.expressions import quote
from cohortwise.llm import ragged
from cohortwise.llm.batches import flatten_bytes, map_chunks
from cohortwise.llm.columns import column, text_of
from cohortwise.llm.hmm import Hmm
from cohortwise.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    HashPartitioner,
    columns_to_numpy,
    serialize_records,
    deserialize_records,
)
from cohortwise.llm.words import TokenizedTexts, hash_values
from cohortwise.operators.blocks import PartialSums, sum_blocks
from cohortwise.sources.storage import checkpoint

# Words are never empty, so the empty string is a safe end-of-document sentinel.
END_TOKEN = b""
SUFFIX_BYTES = 3
SUFFIX_CLASSES = 1024
MIN_WORD_COUNT = 20
# Pseudocount below 1, so that an unseen word is less likely than a word seen once.
UNSEEN_COUNT = 0.5
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, spelled_score double"


@dataclass(frozen=True)
class TokenizedCorpus:
    """Documents tokenized once and stored compactly, one chunk per row, for reuse in later passes.

    Each chunk holds the passthrough columns (``documents``), token counts (``lengths``), training flags
    (``learned``), its serialized vocabulary (``words``) and serialized indices into that vocabulary (``tokens``).
    """

    chunks: DataFrame
    buckets: HashPartitioner
    kept: StructType

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        learn: Column | None = None,
        keep: tuple[str, ...] = ("doc_id",),
        text_col: str = "text",
    ) -> Self:
        """Tokenize ``docs``. ``learn`` selects training rows (default: all); ``keep`` lists passthrough columns."""
        docs = docs.select(
            struct(*map(column, keep)).alias("document"),
            (lit(True) if learn is None else coalesce(learn, lit(False))).alias(
                "learned"
            ),
            text_of(text_col).alias("text"),
        )
        passthrough_schema = docs.schema["document"].dataType.toNullable()
        fields = ", ".join(
            f"{quote(field.name)}: {field.dataType.simpleString()}"
            for field in passthrough_schema
        )
        schema = (
            f"documents array<struct<{fields}>>, learned array<boolean>, lengths array<bigint>, "
            "words binary, tokens binary, n_bytes bigint"
        )
        chunk_id = xxhash64(monotonically_increasing_id())
        chunks = checkpoint(
            map_chunks(docs, schema, _tokenize).withColumn("chunk", chunk_id)
        )
        n_bytes = chunks.selectExpr("coalesce(sum(n_bytes), 0)").first()[0]
        return cls(
            chunks,
            HashPartitioner.for_bytes(docs.sparkSession, n_bytes),
            passthrough_schema,
        )


class SymbolTable(NamedTuple):
    """Mapping from words to HMM symbols.

    ``frequent`` lists the words with their own symbol, and ``class_tokens`` has the token count per suffix class.
    ``spelling`` is a byte unigram model of the infrequent training words: the log10 probability of each byte,
    followed by that of the end of a word.
    """

    frequent: pa.Array
    class_tokens: np.ndarray
    spelling: np.ndarray

    def of(self, words: pa.Table) -> np.ndarray:
        frequent_idx = (
            pc.index_in(words["word"], self.frequent).fill_null(-1).to_numpy()
        )
        return np.where(
            frequent_idx >= 0, SUFFIX_CLASSES + frequent_idx, words["ending"].to_numpy()
        )

    def log10_shares(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return log10 P(word | symbol) for words with the given training counts."""
        suffix_class = np.minimum(symbols, SUFFIX_CLASSES - 1)
        probs = np.maximum(counts, UNSEEN_COUNT) / (
            self.class_tokens[suffix_class] + UNSEEN_COUNT
        )
        return np.where(symbols < SUFFIX_CLASSES, np.log10(probs), 0)

    def log10_spellings(self, words: pa.Array) -> np.ndarray:
        """Return each word's log10 probability under the byte unigram model, or 0 for the end token."""
        data, bounds = flatten_bytes(words)
        return ragged.sums(self.spelling[data], bounds) + self.spelling[-1] * (
            np.diff(bounds) > 0
        )


@dataclass(frozen=True)
class HiddenMarkovLanguageModel:
    """A fitted HMM language model.

    ``counts`` holds each training ``word`` and its count ``n``. ``history`` holds the likelihood before each pass.
    """

    hmm: Hmm
    symbols: SymbolTable
    counts: DataFrame
    buckets: HashPartitioner
    n_tokens: int
    n_words: int
    history: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        corpus: TokenizedCorpus,
        states: int = 8,
        passes: int = 5,
        max_word_symbols: int = 50_000,
        seed: int = 42,
    ) -> Self:
        """Count the training words, then run ``passes`` Baum-Welch iterations over all training texts in full.

        A word needs at least ``1 / max_word_symbols`` of the tokens to get its own symbol, bounding the symbol count.
        """
        partial_counts = corpus.chunks.select("words").mapInArrow(
            partial(_emit_word_counts, buckets=corpus.buckets), SHUFFLE_BLOCK_SCHEMA
        )
        schema = "word binary, ending smallint, n bigint, bucket bigint"
        counts = checkpoint(
            corpus.buckets.reduce(
                partial_counts,
                schema,
                partial(_sum_word_counts, buckets=corpus.buckets),
            )
        )
        n_words, n_tokens = counts.selectExpr("count(*)", "coalesce(sum(n), 0)").first()
        symbols, symbol_counts = _build_symbol_table(
            counts, max(MIN_WORD_COUNT, -(-n_tokens // max_word_symbols))
        )

        hmm = Hmm.initial(states, symbol_counts, seed)
        history = []
        train_df = corpus.chunks.where("array_contains(learned, true)").select(
            "learned", "lengths", "words", "tokens"
        )
        for _ in range(passes if n_tokens else 0):
            totals = sum_blocks(
                train_df, partial(_expected_counts, hmm=hmm, symbols=symbols)
            )
            by_state = np.stack([totals[(state,)] for state in range(states)])
            hmm = Hmm(
                by_state[:, 0], by_state[:, 1 : 1 + states], by_state[:, 1 + states :]
            ).normalized()
            history.append(totals[(states,)].item())
        return cls(
            hmm, symbols, counts, corpus.buckets, n_tokens, n_words, tuple(history)
        )

    def score(self, corpus: TokenizedCorpus) -> DataFrame:
        """Return passthrough columns plus ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``spelled_score``.

        ``score`` is the exact log10 probability of the full text, and ``base_score`` is the same under an add-one
        smoothed unigram model of the training tokens. Both treat any out-of-vocabulary (OOV) word as a single unknown
        token. ``spelled_score`` adds the byte-level log10 probability of each OOV word, so use it to detect gibberish.
        ``n_known`` counts the tokens seen in training.

        A null or empty text consists of only the end token. Duplicate rows are each trained on and scored,
        passthrough columns named like a score column are overwritten, and empty input returns no rows. With no
        training tokens, every token is OOV, ``base_score`` is 0 and all symbols are equally likely.

        Each chunk looks up only its distinct words, so even the most frequent word shuffles one record per chunk.
        """
        requests_df = corpus.chunks.select("chunk", "words").mapInArrow(
            partial(_emit_lookup_requests, buckets=self.buckets), SHUFFLE_BLOCK_SCHEMA
        )
        passthrough_fields = [
            field
            for field in corpus.kept
            if field.name not in StructType.fromDDL(_SCORE_SCHEMA).names
        ]
        schema = StructType([*passthrough_fields, *StructType.fromDDL(_SCORE_SCHEMA)])
        hmm = self.hmm
        symbols = self.symbols
        chunk_partitioner = corpus.buckets
        arrow_schema = to_arrow_schema(schema)
        unigram_total = self.n_tokens + self.n_words + 1

        def lookup_counts(requests: pa.Table, counts: pa.Table) -> pa.Table:
            return (
                _resolve_lookups(
                    deserialize_records(requests["parcel"]),
                    counts,
                    symbols,
                    chunk_partitioner,
                )
                if len(requests)
                else requests
            )

        def score_chunks(chunks: pa.Table, shuffle_blocks: pa.Table) -> pa.Table:
            responses = deserialize_records(shuffle_blocks["parcel"])
            scores = (
                _score_chunk(chunk, responses, hmm, symbols, unigram_total)
                for chunk in chunks.to_batches(1)
            )
            return (
                pa.concat_tables(scores).select(arrow_schema.names).cast(arrow_schema)
            )

        by_word = self.buckets.grouped(requests_df).cogroup(
            self.counts.groupBy("bucket")
        )
        grouped_responses = chunk_partitioner.grouped(
            by_word.applyInArrow(lookup_counts, SHUFFLE_BLOCK_SCHEMA)
        )
        chunks = corpus.chunks.withColumn(
            "bucket", chunk_partitioner.of_column("chunk")
        ).drop("words", "learned")
        return (
            chunks.groupBy("bucket")
            .cogroup(grouped_responses)
            .applyInArrow(score_chunks, schema)
        )


def _tokenize(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    tokenized = TokenizedTexts.of(docs["text"], lower=True)
    vocabulary = pa.concat_arrays([tokenized.vocabulary, pa.array([END_TOKEN])])
    codes = np.insert(tokenized.codes, tokenized.bounds[1:], len(tokenized.vocabulary))
    lengths = np.diff(tokenized.bounds) + 1
    train_mask = np.repeat(docs["learned"].to_numpy(zero_copy_only=False), lengths)
    suffixes = pc.binary_slice(
        pc.binary_reverse(vocabulary), 0, SUFFIX_BYTES
    ).dictionary_encode()
    word_columns = {
        "word": vocabulary,
        "ending": (hash_values(suffixes.dictionary) % SUFFIX_CLASSES).astype(np.int16)[
            suffixes.indices.to_numpy()
        ],
        "n": np.bincount(codes[train_mask], minlength=len(vocabulary)).astype(np.int32),
    }
    doc_columns = {
        "documents": docs["document"],
        "learned": docs["learned"],
        "lengths": lengths,
    }
    yield pa.record_batch(
        {
            **{
                name: pa.ListArray.from_arrays([0, len(docs)], values)
                for name, values in doc_columns.items()
            },
            "words": [serialize_records(pa.table(word_columns))],
            "tokens": [serialize_records(pa.table({"code": codes}))],
            "n_bytes": [docs["text"].nbytes],
        }
    )


def _emit_word_counts(
    batches: Iterator[pa.RecordBatch], buckets: HashPartitioner
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["words"]:
            words = deserialize_records([payload])
            words = words.filter(pc.greater(words["n"], 0))
            yield buckets.send(
                hash_values(words["word"]), dict(zip(words.column_names, words.columns))
            )


def _sum_word_counts(records: pa.Table, buckets: HashPartitioner) -> pa.Table:
    totals = records.group_by(["word", "ending"], use_threads=False).aggregate(
        [("n", "sum")]
    )
    totals = totals.rename_columns({"n_sum": "n"})
    return totals.append_column(
        "bucket", pa.array(buckets.of(hash_values(totals["word"])))
    )


def _build_symbol_table(
    counts: DataFrame, min_count: int
) -> tuple[SymbolTable, np.ndarray]:
    """Return the symbol table and the training token count of each symbol."""
    is_frequent = f"(n >= {min_count} OR length(word) = 0)"
    frequent = {END_TOKEN: 0} | dict(
        sorted((bytes(row.word), row.n) for row in counts.where(is_frequent).collect())
    )
    totals = sum_blocks(
        counts.where(f"NOT {is_frequent}").drop("bucket"), _class_and_byte_counts
    )
    class_counts = totals.get((0,), np.zeros(SUFFIX_CLASSES))
    smoothed_bytes = totals.get((1,), np.zeros(257)) + 1
    symbols = SymbolTable(
        pa.array(list(frequent)),
        class_counts,
        np.log10(smoothed_bytes / smoothed_bytes.sum()),
    )
    return symbols, np.append(class_counts, list(frequent.values()))


def _class_and_byte_counts(words: pa.RecordBatch) -> PartialSums:
    yield (0,), np.bincount(words["ending"], words["n"], SUFFIX_CLASSES)
    yield (1,), np.append(
        np.bincount(flatten_bytes(words["word"])[0], minlength=256), len(words)
    )


def _expected_counts(
    chunks: pa.RecordBatch, hmm: Hmm, symbols: SymbolTable
) -> PartialSums:
    """Yield expected start, transition and emission counts keyed by state, then the likelihood under the next key."""
    for chunk in pa.table(chunks).to_batches(1):
        train_mask, lengths = (
            chunk[name].flatten().to_numpy(zero_copy_only=False)
            for name in ("learned", "lengths")
        )
        codes = deserialize_records(chunk["tokens"])["code"].to_numpy()[
            np.repeat(train_mask, lengths)
        ]
        bounds = ragged.bounds_from_lengths(lengths[train_mask])
        counts, likelihood = hmm.expected_counts(
            symbols.of(deserialize_records(chunk["words"]))[codes], bounds
        )
        yield from (
            ((state,), values)
            for state, values in enumerate([*np.column_stack(counts), likelihood])
        )


def _emit_lookup_requests(
    batches: Iterator[pa.RecordBatch], buckets: HashPartitioner
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_id, payload in zip(batch["chunk"].to_pylist(), batch["words"]):
            words = deserialize_records([payload])
            requests = {
                "word": words["word"],
                "ending": words["ending"],
                "chunk": np.full(len(words), chunk_id),
                "code": np.arange(len(words), dtype=np.int32),
            }
            yield buckets.send(hash_values(words["word"]), requests)


def _resolve_lookups(
    requests: pa.Table,
    counts: pa.Table,
    symbols: SymbolTable,
    chunk_partitioner: HashPartitioner,
) -> pa.Table:
    indices = pc.index_in(requests["word"], counts["word"].combine_chunks())
    n_seen = counts["n"].take(indices).fill_null(0).to_numpy()
    spelling_scores = np.zeros(len(requests), np.float32)
    spelling_scores[n_seen == 0] = symbols.log10_spellings(
        requests["word"].filter(n_seen == 0).combine_chunks()
    )
    responses = {
        "chunk": requests["chunk"].to_numpy(),
        "code": requests["code"].to_numpy(),
        "symbol": symbols.of(requests),
        "n": n_seen,
        "spelling": spelling_scores,
    }
    return pa.table(
        chunk_partitioner.send(responses["chunk"].view(np.uint64), responses)
    )


def _score_chunk(
    chunk: pa.RecordBatch,
    responses: pa.Table,
    hmm: Hmm,
    symbols: SymbolTable,
    unigram_total: int,
) -> pa.Table:
    chunk_responses = responses.filter(
        pc.equal(responses["chunk"], chunk["chunk"][0])
    ).sort_by("code")
    word_symbols, counts, spelling_scores = columns_to_numpy(
        chunk_responses, "symbol", "n", "spelling"
    )
    codes = deserialize_records(chunk["tokens"])["code"].to_numpy()
    lengths = chunk["lengths"].flatten().to_numpy()
    bounds = ragged.bounds_from_lengths(lengths)
    within_class_scores = ragged.sums(
        symbols.log10_shares(word_symbols, counts)[codes], bounds
    )
    scores = hmm.log10_likelihoods(word_symbols[codes], bounds) + within_class_scores
    documents = chunk["documents"].flatten()
    return pa.table(
        {
            **dict(zip(documents.type.names, documents.flatten())),
            "n_tokens": lengths,
            "n_known": ragged.sums((counts > 0)[codes], bounds),
            "base_score": ragged.sums(
                np.log10((counts + 1) / unigram_total)[codes], bounds
            ),
            "score": scores,
            "spelled_score": scores + ragged.sums(spelling_scores[codes], bounds),
        }
    )
