"""Shuffle large numbers of small records, such as one per word of a corpus, without making each a Spark row.

A task serializes the records for each bucket into a *shuffle block*, a compressed Arrow table stored in the binary
``parcel`` column. Spark shuffles and groups the blocks. The bucket count scales with the corpus, so each bucket
fits in memory.
"""

from collections.abc import Callable, Iterable, Mapping
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import shiftrightunsigned
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.llm import ragged
from cohortwise.llm.batches import map_chunks

SHUFFLE_BLOCK_SCHEMA = "bucket bigint, parcel binary"
TEXT_BYTES_PER_BUCKET = 6 << 20


def serialize_records(records: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
        writer.write_table(records)
    return sink.getvalue().to_pybytes()


def deserialize_records(blocks: Iterable[pa.BinaryScalar]) -> pa.Table:
    """Deserialize one or more shuffle blocks into a single table."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.concat_tables(
        pa.ipc.open_stream(block.as_buffer(), options=options).read_all()
        for block in blocks
    )


def columns_to_numpy(
    records: pa.Table | pa.RecordBatch, *names: str
) -> list[np.ndarray]:
    return [records[name].to_numpy(zero_copy_only=False) for name in names]


def map_to_shuffle_blocks(
    texts: DataFrame, map_fn: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]
) -> DataFrame:
    """Apply ``map_fn`` to each chunk of rows with a ``text`` column and return the resulting shuffle blocks.

    A chunk's output for a bucket depends on which rows it contains. After an executor is lost, some buckets have
    read a task's first attempt and others read its retry, so chunking must be deterministic. Row order after a
    shuffle is not, so rows are sorted within each partition first.
    """
    sort_keys = [name for name in texts.columns if name != "text"]
    return map_chunks(
        texts.sortWithinPartitions(*sort_keys, "text"), SHUFFLE_BLOCK_SCHEMA, map_fn
    )


class HashPartitioner(NamedTuple):
    """Partitions hashed keys into ``count`` buckets.

    With more than ``fan_out`` buckets, each of a chunk's shuffle blocks would hold only a few records. The shuffle
    then runs in two stages: records first go to a band of adjacent buckets, where blocks from many chunks are
    merged and repartitioned.
    """

    count: int
    fan_out: int = 10_000

    @classmethod
    def for_bytes(cls, spark: SparkSession, text_bytes: int) -> Self:
        """Create a partitioner with enough buckets for one record per word of the text and to keep all cores busy."""
        return cls(
            max(
                2 * spark.sparkContext.defaultParallelism,
                -(-text_bytes // TEXT_BYTES_PER_BUCKET),
            )
        )

    @classmethod
    def for_texts(cls, df: DataFrame) -> Self:
        return cls.for_bytes(
            df.sparkSession,
            df.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0],
        )

    @property
    def band_width(self) -> int:
        return 1 if self.count <= self.fan_out else int(self.count**0.5)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(24)) % np.uint64(self.count)).astype(np.int64)

    def of_column(self, hash_col: str) -> Column:
        """Return the bucket id for a column of hashes, matching ``of``."""
        return shiftrightunsigned(hash_col, 24) % self.count

    def send(
        self, hashes: np.ndarray, records: Mapping[str, np.ndarray | pa.Array]
    ) -> pa.RecordBatch:
        """Partition records by hash and serialize them as rows of ``SHUFFLE_BLOCK_SCHEMA``."""
        buckets, width = self.of(hashes), self.band_width
        if width == 1:
            return _build_shuffle_blocks(buckets, pa.table(dict(records)))
        intermediate_buckets = (
            buckets // width * width + TaskContext.get().partitionId() % width
        )
        return _build_shuffle_blocks(
            intermediate_buckets, pa.table({**records, "destination": buckets})
        )

    def grouped(self, blocks: DataFrame) -> GroupedData:
        """Group the shuffle blocks produced by ``send`` by destination bucket."""
        if self.band_width > 1:
            blocks = _apply_per_bucket(
                blocks.groupBy("bucket"), SHUFFLE_BLOCK_SCHEMA, _forward
            )
        return blocks.groupBy("bucket")

    def reduce(
        self,
        blocks: DataFrame,
        schema: str,
        reduce_fn: Callable[[pa.Table], pa.RecordBatch],
    ) -> DataFrame:
        """Apply ``reduce_fn`` to all the records of each bucket."""
        return _apply_per_bucket(self.grouped(blocks), schema, reduce_fn)


def _build_shuffle_blocks(buckets: np.ndarray, records: pa.Table) -> pa.RecordBatch:
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    bounds = ragged.run_bounds(buckets)
    blocks = [
        serialize_records(records.take(order[start:end]))
        for start, end in pairwise(bounds)
    ]
    return pa.record_batch(
        {"bucket": buckets[bounds[:-1]], "parcel": pa.array(blocks, pa.binary())}
    )


def _forward(records: pa.Table) -> pa.RecordBatch:
    return _build_shuffle_blocks(
        records["destination"].to_numpy(), records.drop_columns("destination")
    )


def _apply_per_bucket(
    groups: GroupedData, schema: str, reduce_fn: Callable[[pa.Table], pa.RecordBatch]
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def reduce_bucket(group: pa.Table) -> pa.Table:
        return pa.table(
            reduce_fn(deserialize_records(group["parcel"]).combine_chunks())
        ).cast(arrow_schema)

    return groups.applyInArrow(reduce_bucket, schema)
