"""Compute digests of lists that may be too large to collect into a single row."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cohortwise.functions.expressions import quote
from cohortwise.operators.frames import derive_columns, project, summarize

_RANGE_BITS = 12
_BATCH_ROWS = 10_000


def id_list_digests(
    df: DataFrame, group_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Return the lowercase hex SHA-256 of each group's non-null integer IDs, sorted ascending and comma-separated.

    Sorting and concatenation are distributed across tasks by ID range. Hashing is sequential, so only that step
    streams a group's chunks through a single task.
    """
    ids_df = project(df, key=quote(group_col), id=f"bigint({quote(id_col)})").dropna(
        subset="id"
    )
    bucketed_df = derive_columns(ids_df, range=f"shiftright(id, {_RANGE_BITS})")
    chunks_df = summarize(
        bucketed_df,
        ["key", "range"],
        text="array_join(sort_array(collect_list(id)), ',')",
    )
    sorted_df = (
        chunks_df.repartition("key")
        .sortWithinPartitions("key", "range")
        .select("key", "text")
    )
    arrow_schema = to_arrow_schema(sorted_df.schema)

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        chunks = (
            chunk for batch in batches for chunk in zip(*batch.to_pydict().values())
        )
        for key, group_chunks in groupby(chunks, itemgetter(0)):
            digest = hashlib.sha256()
            for chunk_index, (_, text) in enumerate(group_chunks):
                digest.update(f",{text}".encode() if chunk_index else text.encode())
            yield key, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(zip(*rows)), arrow_schema)
            for rows in batched(hash_groups(batches), _BATCH_ROWS)
        )

    return sorted_df.mapInArrow(hash_partition, sorted_df.schema).toDF(
        group_col, output_col
    )
