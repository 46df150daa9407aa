"""Schemas and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators.frames import spread
from cohortwise.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with at least the columns in ``SCHEMAS``, repartitioning it if it has fewer splits than cores."""
    return spread(
        spark.read.parquet(table_path(data_dir, name)), key=SCHEMAS[name].split()[0]
    )
