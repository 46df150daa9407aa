"""Matrix operations on Arrow batches within tasks, with partial results aggregated by Spark."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.operators.frames import collect_bounded, derive_columns

PartialSums = Iterable[tuple[tuple[int, ...], np.ndarray]]

_SCHEMA = "key array<bigint>, total binary"
_KEYS_PER_FLUSH = 8192
MAX_COLLECT_KEYS = 50_000
CORES_PER_LANE = 32


def to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix, with nulls as NaN. Skips empty arrays if given ``width``."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(-1, width) if width else values.reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one array per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def group_positions(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct integer key in a batch with the indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))


def sum_blocks(
    rows: DataFrame,
    compute_partials: Callable[[pa.RecordBatch], PartialSums],
    limit: int = MAX_COLLECT_KEYS,
) -> dict[tuple[int, ...], np.ndarray]:
    """Sum by key the arrays that ``compute_partials`` produces for each batch, and return them flattened.

    A map-side combine limits the shuffle to about one array per task and key.
    On large clusters, a salted intermediate aggregation keeps any one task from receiving an array from every other.
    Raises ``TooManyRowsError`` if there are more than ``limit`` keys.
    """

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _aggregate_partials(
            item for batch in batches for item in compute_partials(batch)
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _aggregate_partials(
            (tuple(row["key"]), np.frombuffer(row["total"]))
            for batch in batches
            for row in batch.to_pylist()
        )

    totals_df = rows.mapInArrow(combine, _SCHEMA)
    if (
        n_salts := rows.sparkSession.sparkContext.defaultParallelism // CORES_PER_LANE
    ) > 1:
        salted_df = derive_columns(
            totals_df, lane=f"spark_partition_id() % {n_salts}"
        ).repartition(n_salts, "key", "lane")
        totals_df = salted_df.mapInArrow(merge, _SCHEMA)
    totals_df = totals_df.repartition("key").mapInArrow(merge, _SCHEMA)
    return {
        tuple(key): np.frombuffer(total)
        for key, total in collect_bounded(totals_df, "partial sums", limit)
    }


def _aggregate_partials(partials: PartialSums) -> Iterator[pa.RecordBatch]:
    totals: dict[tuple[int, ...], np.ndarray] = {}
    for key, values in partials:
        totals[key] = (
            totals.get(key, 0.0) + np.asarray(values, dtype=np.float64).ravel()
        )
        if len(totals) == _KEYS_PER_FLUSH:
            yield _to_record_batch(totals)
            totals = {}
    if totals:
        yield _to_record_batch(totals)


def _to_record_batch(totals: dict[tuple[int, ...], np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": pa.array(list(totals), pa.list_(pa.int64())),
            "total": pa.array(
                [total.tobytes() for total in totals.values()], pa.binary()
            ),
        }
    )
