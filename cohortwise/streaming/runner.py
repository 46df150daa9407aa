"""Shared streaming helpers for reading landing folders, deduplicating records and running checkpointed queries."""

import math
import threading
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.expressions import quote
from cohortwise.operators.frames import derive_columns, summarize
from cohortwise.session import PARTITIONS_SETTING, parallelism
from cohortwise.sources.outputs import OutputFolder
from cohortwise.sources.storage import exists, replace_table
from cohortwise.sources.tables import SCHEMAS, read_table, table_path

BACKFILL_BATCHES = 3
MAX_FILES_PER_TASK = 8
_ARRIVAL_COLUMNS = {"intake_records": "received_at", "predictions": "scored_at"}

# Use RocksDB with changelog checkpointing, so that the deduplication state does not have to fit in memory.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


def build_arrival_filters(
    df: DataFrame, arrival_column: str, n_periods: int
) -> list[str]:
    """Return SQL predicates that split the rows into equal-length arrival-time periods, earliest first."""
    timestamp = quote(arrival_column)
    first, last = summarize(
        df,
        [],
        first=f"unix_micros(min({timestamp}))",
        last=f"unix_micros(max({timestamp}))",
    ).first()
    first, stop = first or 0, (last or 0) + 1
    bounds = [
        f"timestamp_micros({first + (stop - first) * i // n_periods})"
        for i in range(n_periods + 1)
    ]
    return [
        f"{timestamp} >= {bounds[i]} AND {timestamp} < {bounds[i + 1]}"
        for i in range(n_periods)
    ]


def read_landing_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output: OutputFolder,
    landing_dir: str | None,
) -> DataFrame:
    """Stream the Parquet files in a landing folder, splitting any backlog across several micro-batches.

    If ``landing_dir`` is not given, the stream backfills from the stored table.
    """
    folder = landing_dir or _prepare_backfill_folder(spark, data_dir, table, output)
    n_files = len(spark.read.schema(SCHEMAS[table]).parquet(folder).inputFiles())
    files_per_batch = min(
        math.ceil(n_files / BACKFILL_BATCHES) or 1,
        MAX_FILES_PER_TASK * parallelism(spark),
    )
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _prepare_backfill_folder(
    spark: SparkSession, data_dir: str, table: str, output: OutputFolder
) -> str:
    """Return the table's path or, if it has too few files to batch, that of a copy partitioned by arrival period."""
    copy_path = output.path("deliveries")
    marker_name = "deliveries.done"
    if not exists(spark, output.path(marker_name)):
        source_df = read_table(spark, data_dir, table)
        if len(source_df.inputFiles()) >= BACKFILL_BATCHES:
            return table_path(data_dir, table)
        filters = build_arrival_filters(
            source_df, _ARRIVAL_COLUMNS[table], BACKFILL_BATCHES
        )
        period_expr = (
            "CASE "
            + " ".join(
                f"WHEN {condition} THEN {i}" for i, condition in enumerate(filters)
            )
            + " END"
        )
        replace_table(
            spark,
            copy_path,
            derive_columns(source_df, period=period_expr)
            .write.partitionBy("period")
            .parquet,
        )
        output.document(marker_name, {"table": table})
    return copy_path


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, however late duplicates arrive. There is no watermark, so state never expires.

    Stateful deduplication has no map-side step. Dropping exact duplicates within each Arrow batch first
    prevents a repeatedly resent record from overloading one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def process_available_batches(
    updates: DataFrame, batch_fn: Callable[[DataFrame], None], output: OutputFolder
) -> None:
    """Call ``batch_fn`` on each micro-batch not yet committed to the output folder's checkpoint, then stop.

    An interrupted batch is replayed on the next run, so ``batch_fn`` must be idempotent.
    """
    conf = updates.sparkSession.conf
    writer = updates.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: batch_fn(batch)
    )
    with _query_start_lock:
        settings = _STATE_SETTINGS | {
            PARTITIONS_SETTING: str(parallelism(updates.sparkSession))
        }
        defaults = {
            name: value
            for name, value in settings.items()
            if conf.get(name, None) is None
        }
        try:
            for name, value in defaults.items():
                conf.set(name, value)
            query = writer.trigger(availableNow=True).start(
                checkpointLocation=output.path("checkpoint")
            )
        finally:
            for name in defaults:
                conf.unset(name)
    try:
        query.awaitTermination()
    finally:
        query.stop()
