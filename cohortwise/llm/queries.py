"""Queries that run each corpus operator on its full input table, replacing large outputs with digests."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, regexp_replace, sha2, trim

from cohortwise.llm.columns import text_of
from cohortwise.llm.embedding_dedup import near_duplicate_vectors
from cohortwise.llm.html_extraction import MainTextExtractor, synthesize_training_pages
from cohortwise.llm.language_id import LanguageIdentifier
from cohortwise.llm.lm_scoring import HiddenMarkovLanguageModel, TokenizedCorpus
from cohortwise.llm.mixing import MixtureConfig, mixing_schedule
from cohortwise.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from cohortwise.llm.piece_codec import encode_texts
from cohortwise.llm.piece_model import PieceModel
from cohortwise.llm.substring_dedup import remove_repeated_passages
from cohortwise.llm.tables import read_corpus_table
from cohortwise.llm.token_counts import count_tokens
from cohortwise.llm.warc import read_archives, write_archives
from cohortwise.operators.frames import project
from cohortwise.sources.storage import latest_version, new_temp_path, publish_version
from cohortwise.sources.tables import table_path


def source_mixture(
    spark: SparkSession, data_dir: str, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the documents' training order under temperature-based source mixing."""
    return mixing_schedule(
        spark.read.parquet(table_path(data_dir, "documents")), mixture
    ).drop("doc_key")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(folds=4)
    )
    identifier = LanguageIdentifier.fit(docs.filter("NOT held_out"))
    return identifier.transform(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_share"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 35
) -> DataFrame:
    """Return each document's count of words removed as duplicates and a digest of the whitespace-normalized rest."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window
    )
    normalized_text = trim(
        regexp_replace(text_of("kept_text"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a hidden Markov model and a unigram model, holding out a seventh from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(folds=7)
    )
    corpus = TokenizedCorpus.of(
        docs, learn=~col("held_out"), keep=("doc_id", "held_out")
    )
    model = HiddenMarkovLanguageModel.fit(corpus)
    scores = model.score(corpus).withColumn(
        "train_tokens", lit(model.n_tokens).cast("bigint")
    )
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return scores.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "spelled_score"
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and of the decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    decoded = encode_texts(docs, PieceModel.load(model_path), packed=True, decoded=True)
    digests = {
        "ids_sha256": "sha2(token_ids, 256)",
        "decoded_sha256": "sha2(decoded_text, 256)",
    }
    return project(decoded, "doc_id", "n_tokens", **digests)


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    context_tokens: int = 4096,
    model_path: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), PieceModel.load(model_path)
    )
    return project(
        token_counts,
        "doc_id",
        "n_bytes",
        "n_tokens",
        over_limit=f"n_tokens > {context_tokens}",
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the web pages to WARC archives and return the records read back from them.

    Each run adds a version under ``out_dir``, which is committed only after all of its archives are written.
    """
    archive_dir = out_dir or new_temp_path(spark, "archives")
    publish_version(
        spark,
        archive_dir,
        partial(write_archives, read_corpus_table(spark, data_dir, "pages")),
    )
    records = read_archives(
        spark, latest_version(spark, archive_dir), payloads=False
    ).filter("record_type != 'warcinfo'")
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, using an extractor trained on synthetic variants of sampled pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = MainTextExtractor.fit(synthesize_training_pages(pages)).transform(pages)
    return project(extracted, "page_id", "url", "text", n_chars="bigint(length(text))")


def _is_held_out(folds: int) -> Column:
    """Flag one fold as the holdout set, using the CRC32 of ``doc_id``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(2)
