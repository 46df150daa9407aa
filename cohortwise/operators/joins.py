"""Skew-tolerant equi-joins. All joins are null-safe: a null key matches a null key."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cohortwise.functions.expressions import quote
from cohortwise.operators.frames import fits_broadcast, summarize
from cohortwise.sources.storage import checkpoint

TASK_ROWS_SETTING = "spark.cohortwise.taskRows"
DEFAULT_TASK_ROWS = 250_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_SALTED_KEYS = 10_000


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().int % 10**12}"


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table on ``keys``, appending its non-key columns to ``rows``.

    The table is checkpointed and its size estimated. It is broadcast if small enough; otherwise
    ``salted_join`` is used.
    """
    table = checkpoint(table)
    return (broadcast_join if is_broadcastable(table) else salted_join)(
        rows, table, keys, how
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is within the row and byte limits for broadcasting."""
    row_size_expr = " + ".join(
        _estimated_size_expr(quote(field.name), field.dataType) for field in df.schema
    )
    n_rows, n_bytes = df.selectExpr(
        "count(*)", f"coalesce(sum({row_size_expr}), 0)"
    ).first()
    return fits_broadcast(df.sparkSession, n_rows) and n_bytes <= MAX_BROADCAST_BYTES


def broadcast_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: str = "true",
) -> DataFrame:
    """Broadcast a table known to be small and join it on ``keys`` and the extra condition ``also``."""
    return _join_on_keys(rows, table.hint("broadcast"), keys, how, also)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: str = "true",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting the hot keys of ``rows`` across several tasks.

    Key frequencies are computed from ``rows``, or from ``counted`` if that has the same keys and is cheaper to
    read. Keys over the per-task row limit are salted, and their rows in ``table`` are replicated for each salt.
    Only the ``MAX_SALTED_KEYS`` most frequent keys are salted. This bounds the size of their broadcast, and any
    key beyond that cap holds at most ``1 / MAX_SALTED_KEYS`` of the rows.
    """
    n_salts_col = temp_column_name("ways")
    salt_col = temp_column_name("salt")
    n_salts_expr = f"ceil(count(*) / {get_max_task_rows(rows.sparkSession)})"
    salt_counts = summarize(
        rows if counted is None else counted, keys, **{n_salts_col: n_salts_expr}
    )
    hot_keys = checkpoint(
        salt_counts.filter(f"{n_salts_col} > 1")
        .orderBy(desc(n_salts_col))
        .limit(MAX_SALTED_KEYS)
    )
    if hot_keys.isEmpty():
        return _join_on_keys(rows, table, keys, how, also)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            broadcast_join(df, hot_keys, keys, "left")
            .withColumn(salt_col, F.expr(salt_expr))
            .drop(n_salts_col)
        )

    # Hashing the partition ID spreads even duplicate rows across salts, and is stable across task retries.
    hash_cols = [
        quote(name) for name, dtype in rows.dtypes if dtype in ("int", "bigint")
    ]
    row_salt_expr = f"pmod(xxhash64({', '.join(['spark_partition_id()', *hash_cols])}), coalesce({n_salts_col}, 1))"
    all_salts_expr = f"explode(sequence(0L, coalesce({n_salts_col}, 1) - 1))"
    return _join_on_keys(
        add_salt(rows, row_salt_expr),
        add_salt(table, all_salts_expr),
        [*keys, salt_col],
        how,
        also,
    ).drop(salt_col)


def _join_on_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, also: str
) -> DataFrame:
    key_aliases = {key: temp_column_name("key") for key in keys}
    condition = " AND ".join(
        [
            *(f"{quote(key)} <=> {alias}" for key, alias in key_aliases.items()),
            f"({also})",
        ]
    )
    return rows.join(
        table.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def _estimated_size_expr(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(dtype, StringType | BinaryType):
        return f"(16L + coalesce(octet_length({expr}), 0))"
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _estimated_size_expr(f"{expr}.{quote(field.name)}", field.dataType)
                    for field in dtype
                ),
            ]
        )
    if isinstance(dtype, ArrayType):
        item = temp_column_name("item")
        return f"coalesce(aggregate({expr}, 16L, (total, {item}) -> total + {_estimated_size_expr(item, dtype.elementType)}), 8)"
    return "8L"
