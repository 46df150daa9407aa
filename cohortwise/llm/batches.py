"""Pass text to NumPy on executors in chunks of a few megabytes, so memory use is independent of partition size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.llm import ragged
from cohortwise.operators.joins import temp_column_name

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
CHUNK_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about one chunk, unless the session already configures a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(CHUNK_BYTES * 15 // 16))


def release_memory() -> None:
    """Return unused Arrow pool memory to the OS. Workers are reused across tasks, and NumPy cannot use that pool."""
    pa.default_memory_pool().release_unused()


def chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Return row slices that each cover about ``CHUNK_BYTES`` of text or list items. Rows are never split."""
    start_offsets = ragged.bounds_from_lengths(_value_sizes(values))[:-1]
    return (
        slice(*pair)
        for pair in pairwise(ragged.run_bounds(start_offsets // CHUNK_BYTES).tolist())
    )


def _value_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_value_sizes, values.flatten()))
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return sizes.fill_null(0).to_numpy()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from concatenated bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def with_computed_columns(
    df: DataFrame, input_col: Column, schema: str, func: Callable[[pa.Array], Iterable]
) -> DataFrame:
    """Append the columns in ``schema`` by applying ``func`` to each chunk of ``input_col``.

    Only ``input_col`` is sent to Python. There is no shuffle, so partitioning and row order are preserved.
    """
    limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for values in batches:
            for chunk in chunk_slices(values):
                yield pa.record_batch(
                    list(func(values[chunk])), names=arrow_schema.names
                ).cast(arrow_schema).to_struct_array()
        release_memory()

    # Mark the UDF nondeterministic so the optimizer does not inline it into a downstream filter and evaluate it twice.
    compute_udf = arrow_udf(compute_chunks, spark_schema).asNondeterministic()
    temp_col = temp_column_name("computed")
    df = df.withColumn(temp_col, compute_udf(input_col))
    return df.withColumns(
        {field: col(temp_col)[field] for field in spark_schema.names}
    ).drop(temp_col)


def map_chunks(
    df: DataFrame,
    schema: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
) -> DataFrame:
    """Flat-map ``func`` over chunks of rows, using the size of the ``text`` column to set chunk boundaries."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                yield from (result.cast(arrow_schema) for result in func(batch[chunk]))
        release_memory()

    return df.mapInArrow(process_chunks, schema)
