"""Rows cached as NumPy blocks in executor memory, for iterative algorithms that make thousands of passes.

Query planning and Arrow conversion take several times as long as one iteration of such an algorithm.
The rows are therefore converted once, into an RDD with one block per partition. Each iteration is a single Spark job
that computes a small summary per block and merges the summaries.
"""

import gc
import math
import pickle
import socket
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, chain
from operator import itemgetter
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.functions.expressions import quote
from cohortwise.operators.frames import TooManyRowsError
from cohortwise.sources.storage import drop_checkpoint, get_shared_folder

MAX_SHARD_ROWS = 131_072
MAX_KEYS = 50_000
# Number of summaries merged by the driver and by each task, respectively.
FAN_IN, TASK_FAN_IN = 16, 64
# With few tasks, summaries go directly to the driver if their total size is within this limit.
DIRECT_BYTES = 1 << 20
MAX_BLOCKS_PER_TASK = 8
UPDATES_PER_CHECKPOINT = 16
_LONG_LIVED_OBJECTS = 20_000
# Blocks are already pickled. PySpark's usual storage levels would also compress them and decompress on every pass.
_IN_MEMORY = StorageLevel(
    useDisk=False, useMemory=True, useOffHeap=False, deserialized=True
)
_IN_MEMORY_OR_ON_DISK = StorageLevel.MEMORY_AND_DISK_DESER

KeyedSums = Iterable[tuple[Hashable, np.ndarray]]


def compute_shard_count(n_rows: int) -> int:
    """Choose the shard count from the row count alone, so that partial sums are identical on any cluster.

    A pass has both a per-shard and a per-row cost, so shard count and shard size both grow until shards are full.
    """
    balanced_count = 2 ** round(math.log2(max(math.sqrt(n_rows) / 40, 2)))
    return max(balanced_count, math.ceil(n_rows / MAX_SHARD_ROWS))


class PickledFunction:
    """A function and its bound arguments, pickled once and reused across passes.

    This package's code is pickled by value, and re-pickling it would take a third of a short pass.
    """

    def __init__(self, func: Callable, *bound_args: Any):
        self._pickled = cloudpickle.dumps(partial(func, *bound_args))

    def given(self, *args: Any) -> Callable[[Any], Any]:
        """Bind the arguments for one pass and return a function of a block. ``args`` should be plain data."""
        pickled = self._pickled
        return lambda block: pickle.loads(pickled)(*args, block)


@dataclass(frozen=True)
class Shards:
    """An RDD of ``count`` blocks of any type. Block functions must be deterministic, as lost blocks are recomputed."""

    spark: SparkSession
    blocks: RDD
    count: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        count: int,
        build_block: Callable[[pa.RecordBatch], Any],
    ) -> Self:
        """Hash-partition rows by a unique key, then build and checkpoint one block from each key-sorted partition."""
        schema = to_arrow_schema(rows.schema.toNullable())

        def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "rows": [
                            pa.record_batch(batch.columns, schema)
                            .serialize()
                            .to_pybytes()
                        ]
                    }
                )

        def build_partition(serialized_rows: Iterable[Row]) -> list:
            batches = [
                pa.ipc.read_record_batch(pa.py_buffer(row.rows), schema)
                for row in serialized_rows
            ]
            return [
                build_block(
                    pa.concat_batches(
                        [pa.RecordBatch.from_pylist([], schema), *batches]
                    )
                )
            ]

        partitioned_df = rows.repartitionById(
            count, expr(f"int(pmod(xxhash64({quote(key)}), {count}))")
        )
        sorted_df = partitioned_df.sortWithinPartitions(quote(key)).toDF(
            *(f"_{i}" for i in range(len(schema)))
        )
        serialized_rdd = sorted_df.mapInArrow(serialize, "rows binary").rdd
        if serialized_rdd.getNumPartitions() != count:
            # The optimizer removes the shuffle when it knows the table is empty.
            serialized_rdd = serialized_rdd.repartition(count)
        checkpointed = cls(
            rows.sparkSession, serialized_rdd.mapPartitions(build_partition), count
        ).stored()
        serialized_rdd.cleanShuffleDependencies(blocking=True)
        return checkpointed

    @property
    def n_cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism

    def map(self, func: Callable[[Any], Any]) -> Self:
        """Lazily apply ``func`` to each block, recomputing on every pass. ``func`` is pickled and broadcast once."""
        broadcast_func = self.spark.sparkContext.broadcast(cloudpickle.dumps(func))
        return self._with(
            self.blocks.map(lambda block: pickle.loads(broadcast_func.value)(block))
        )

    def map_each(self, funcs: Sequence[Callable[[Any], Any]]) -> Self:
        """Apply each function to every block and union the results."""
        blocks = self.spark.sparkContext.union(
            [self.map(func).blocks for func in funcs]
        )
        return type(self)(self.spark, blocks, self.count * len(funcs))

    def zip(self, other: Self) -> Self:
        """Pair each block with the block at the same index in ``other``."""
        return self._with(self.blocks.zip(other.blocks))

    def exchange(
        self, route: Callable[[Any], Iterable[tuple[int, Any]]], count: int
    ) -> Self:
        """Shuffle ``(shard index, chunk)`` pairs. Each new block is a list of its chunks in deterministic order."""
        return type(self)(
            self.spark,
            self._delivered(route, count).mapPartitions(_gather_in_order),
            count,
        )

    def receive(
        self, sources: Iterable[Self], route: Callable[[Any], Iterable[tuple[int, Any]]]
    ) -> Self:
        """Pair each block with the chunks routed to it from ``sources``, as in ``exchange``, and checkpoint the result.

        Sources are computed sequentially, so only one source's upstream shuffle files are on disk at a time.
        """
        shuffled_rdds = []
        for source in sources:
            shuffled_rdds.append(source._delivered(route, self.count))
            # Reading one partition forces Spark to write the shuffle output for all of them.
            self.spark.sparkContext.runJob(
                shuffled_rdds[-1], lambda chunks: [sum(1 for _ in chunks)], [0]
            )
            source.blocks.cleanShuffleDependencies(blocking=True)
        # The RDDs are co-partitioned, so this needs no further shuffle.
        combined_rdd = reduce(RDD.union, shuffled_rdds).partitionBy(self.count, int)
        checkpointed = self.zip(
            self._with(combined_rdd.mapPartitions(_gather_in_order))
        ).stored()
        combined_rdd.cleanShuffleDependencies(blocking=True)
        return checkpointed

    def packed(self) -> Self:
        """Coalesce many blocks into fewer tasks, with equal tasks per core. Cache the result, and do not ``zip`` it.

        Launching a task takes longer than a short pass over one block. Each task still holds one block at a time.
        """
        n_cores = self.n_cores
        if self.count <= max(n_cores, FAN_IN):
            return self
        return self._with(
            self.blocks.coalesce(
                n_cores * math.ceil(self.count / n_cores / MAX_BLOCKS_PER_TASK)
            )
        )

    def regrouped(
        self, batch_size: int, regroup: Callable[[Sequence], Iterable]
    ) -> Self:
        """Within each ``packed`` partition, replace every ``batch_size`` blocks with the output of ``regroup``.

        ``count`` is unchanged, and so is the strategy for merging summaries.
        """
        if batch_size < 2 or self.blocks.getNumPartitions() >= self.count:
            return self
        regrouped = self.blocks.mapPartitions(
            lambda blocks: chain.from_iterable(
                map(regroup, batched(blocks, batch_size))
            )
        )
        return self._with(regrouped)

    def cached(self) -> Self:
        """Mark the blocks to be cached on the executors during the next pass."""
        self.blocks.persist(_IN_MEMORY_OR_ON_DISK)
        return self

    def stored(self) -> Self:
        """Eagerly cache the blocks and checkpoint them to the shared folder, truncating their lineage.

        Blocks that do not fit in memory are read from the checkpoint, unless the shards were already ``cached``.
        """
        get_shared_folder(self.spark)
        if not self.blocks.is_cached:
            self.blocks.persist(_IN_MEMORY)
        self.blocks.checkpoint()
        self.blocks.count()
        return self

    def uncache(self) -> None:
        self.blocks.unpersist()

    def discard(self) -> None:
        """Unpersist the blocks and delete their checkpoint. Call only when nothing still in use depends on them."""
        self.uncache()
        drop_checkpoint(self.spark, self.blocks)

    def reduce[T](
        self,
        summarize: Callable[[Any], T],
        merge: Callable[[T, T], T],
        n_bytes: float = math.inf,
    ) -> T:
        """Summarize the blocks and merge the results in one pass, tree-reducing on the executors if there are many.

        Shards that are ``packed`` into a few tasks skip that shuffle if the summary size, ``n_bytes``, is small.
        """

        def summarize_block(block: Any) -> T:
            _tune_python_worker()
            return summarize(block)

        def merge_partition(
            partition_id: int, partition: Iterator[T]
        ) -> list[tuple[int, T]]:
            return [
                (partition_id // TASK_FAN_IN, reduce(merge, partition, first))
                for first in partition
            ]

        summaries = self.blocks.map(summarize_block)
        n_tasks = self.blocks.getNumPartitions()
        if self.count > FAN_IN and (
            n_tasks > FAN_IN or n_tasks * n_bytes > DIRECT_BYTES
        ):
            while n_tasks > 1:
                n_tasks = math.ceil(n_tasks / TASK_FAN_IN)
                summaries = (
                    summaries.mapPartitionsWithIndex(merge_partition)
                    .partitionBy(n_tasks, int)
                    .values()
                )
        return summaries.reduce(merge)

    def reduce_each[K, T](
        self,
        keys: Sequence[K],
        summarize: Callable[[Any, K], T],
        merge: Callable[[T, T], T],
    ) -> dict[K, T]:
        """Compute one summary per key in a single pass."""
        summaries = self.reduce(
            lambda block: [summarize(block, key) for key in keys],
            lambda *pair: list(map(merge, *pair)),
        )
        return dict(zip(keys, summaries))

    def sum(
        self,
        partial_sums: Callable[[Any], KeyedSums],
        limit: int = MAX_KEYS,
        n_bytes: float = math.inf,
    ) -> dict[Hashable, np.ndarray]:
        """Sum arrays by key in a single pass. Raises ``TooManyRowsError`` if there are more than ``limit`` keys."""
        totals = self.reduce(
            lambda block: _accumulate_partials({}, partial_sums(block), limit),
            partial(_merge_totals, limit),
            n_bytes,
        )
        if totals is None:
            raise TooManyRowsError(f"Expected at most {limit} partial sums.")
        return totals

    def to_frame(
        self, to_batches: Callable[[Any], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Build a DataFrame from the record batches that ``to_batches`` returns for each block."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def serialize(block: Any) -> Iterator[tuple[bytes]]:
            return (
                (batch.cast(arrow_schema).serialize().to_pybytes(),)
                for batch in to_batches(block)
                if len(batch)
            )

        def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pa.ipc.read_record_batch(rows.as_buffer(), arrow_schema)
                for batch in batches
                for rows in batch["rows"]
            )

        return self.spark.createDataFrame(
            self.blocks.flatMap(serialize), "rows binary"
        ).mapInArrow(deserialize, schema)

    def _delivered(
        self, route: Callable[[Any], Iterable[tuple[int, Any]]], count: int
    ) -> RDD:
        def key_by_target(source_id: int, blocks: Iterable) -> Iterator[tuple]:
            for block in blocks:
                yield from (
                    (int(target), ((source_id, i), chunk))
                    for i, (target, chunk) in enumerate(route(block))
                )

        return self.blocks.mapPartitionsWithIndex(key_by_target).partitionBy(count, int)

    def _with(self, blocks: RDD) -> Self:
        return type(self)(self.spark, blocks, self.count)


class IterativeShards:
    """Context manager for shards that are transformed between the passes of an iterative algorithm.

    Periodic checkpoints limit recomputation after an executor is lost. Earlier states are released.
    """

    def __init__(self, first: Shards):
        self.current, self._n_updates = first.cached(), 0
        self._previous: Shards | None = None
        self._stored: Shards | None = None

    def update(self, func: Callable[[Any], Any]) -> None:
        if self._previous:
            self._previous.uncache()
        self._previous, self.current = self.current, self.current.map(func).cached()
        self._n_updates += 1
        if self._n_updates % UPDATES_PER_CHECKPOINT == 0:
            old_checkpoint, self._stored = self._stored, self.current.stored()
            if old_checkpoint:
                old_checkpoint.discard()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for state in filter(None, (self.current, self._previous, self._stored)):
            state.discard()


def _gather_in_order(received: Iterable[tuple]) -> list[list]:
    return [
        [chunk for _, chunk in sorted(map(itemgetter(1), received), key=itemgetter(0))]
    ]


def _accumulate_partials(
    totals: dict, partial_sums: KeyedSums, limit: int
) -> dict | None:
    for key, values in partial_sums:
        totals[key] = totals[key] + values if key in totals else values
        if len(totals) > limit:
            return None
    return totals


def _merge_totals(limit: int, totals: dict | None, more: dict | None) -> dict | None:
    return (
        None
        if totals is None or more is None
        else _accumulate_partials(totals, more.items(), limit)
    )


def _tune_python_worker() -> None:
    """Remove two sources of latency in a new Python worker, each costing about as much as a short pass.

    Garbage collection scans all loaded modules after every task, and Nagle's algorithm delays the result's last bytes.
    """
    if len(tracked_objects := gc.get_objects()) > _LONG_LIVED_OBJECTS:
        for connection in (
            obj for obj in tracked_objects if type(obj) is socket.socket
        ):
            with suppress(OSError):
                connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, 1)
        gc.freeze()
