"""Build a mixed, tokenized training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the folder
of input tables. Every stage except the last preserves the input columns, whatever their names. Empty input produces
empty output, and texts are never truncated.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from cohortwise.llm.language_id import LanguageIdentifier, has_letter
from cohortwise.llm.mixing import mix_documents, mixing_schedule
from cohortwise.llm.near_dedup import drop_near_duplicates
from cohortwise.llm.piece_codec import encode_texts
from cohortwise.llm.piece_model import PieceModel
from cohortwise.llm.substring_dedup import remove_repeated_passages
from cohortwise.llm.tables import read_corpus_table
from cohortwise.operators.frames import project, spread
from cohortwise.sources.outputs import OutputFolder
from cohortwise.sources.storage import new_temp_path

log = logging.getLogger(__name__)

MIN_LANGUAGE_SCORE = 0.5
ORDER_TABLE = "training_order"


def identify_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    least_score: float = MIN_LANGUAGE_SCORE,
) -> DataFrame:
    """Drop documents with no letters or no confident language, and fill missing labels with the prediction.

    A prediction is accepted if it scores at least ``least_score`` or matches the document's label. The identifier is
    trained on the labelled documents; if there are none, only texts that are null or have no letters are dropped.
    Duplicate rows get the same result.
    """
    identifier = LanguageIdentifier.fit(docs)
    docs_with_letters = docs.filter(has_letter())
    if not identifier.languages:
        return docs_with_letters
    accepted = identifier.transform(_wrap_in_struct(docs_with_letters)).filter(
        f"score >= {least_score} OR lang_pred = document.lang"
    )
    return _unwrap_struct(accepted, lang="coalesce(document.lang, lang_pred)")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates that share 80% of their five-word shingles.

    Duplicate rows are reduced to one. Rows with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 35 words or more, and drop documents that become empty as a result.

    Null and empty texts are unchanged. Passages in duplicate rows count as repeats of each other.
    """
    cleaned = remove_repeated_passages(_wrap_in_struct(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return _unwrap_struct(
        cleaned,
        text="kept_text",
        n_chars="if(n_removed = 0, document.n_chars, length(kept_text))",
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources by downsampling large ones and upsampling small ones, preserving the total size.

    A null source forms its own group, texts with no words are never sampled, and duplicate rows are sampled together.
    """
    return _unwrap_struct(mix_documents(_wrap_in_struct(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the exact text.

    Null text is encoded as an empty string, and duplicate rows are each encoded.
    """
    decoded = encode_texts(docs, PieceModel.load(), decoded=True)
    output_columns = ("doc_id", "lang", "source", "n_tokens", "token_ids")
    return project(
        decoded, *output_columns, round_trips="decoded_text = coalesce(text, '')"
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages, writing each result under ``out_dir`` as a Parquet table named after the stage.

    The ``training_order`` table holds the ``block`` and ``slot`` of each occurrence of a ``doc_id`` in the mixed corpus.
    """
    output = OutputFolder(spark, out_dir or new_temp_path(spark, "corpus"), "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if stage is mix_sources:
            output.parquet(ORDER_TABLE, mixing_schedule(docs).drop("doc_key"))
        docs = output.parquet(name, stage(spark, spread(docs, "doc_id"), sf_dir))
        log.info("Stage %s leaves %d documents.", name, docs.count())
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``document`` struct, so that an operator's output cannot overwrite its columns."""
    return docs.select("doc_id", "source", "text", struct("*").alias("document"))


def _unwrap_struct(df: DataFrame, **overrides: str) -> DataFrame:
    document = col("document")
    for name, expression in overrides.items():
        document = document.withField(name, expr(expression))
    return df.select(document.alias("document")).select("document.*")
