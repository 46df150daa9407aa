"""Helpers for common DataFrame operations, and size guards for collects and broadcasts.

Columns are passed as SQL strings, so each expression takes a single JVM call.
"""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.functions.expressions import array, literal, quote, struct
from cohortwise.protocol import KEY
from cohortwise.sources.storage import checkpoint

BROADCAST_ROWS_SETTING = "spark.cohortwise.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
MAX_COLLECT_ROWS = 100_000


class TooManyRowsError(ValueError):
    """Raised when a table that must be small, such as a model or a list of levels, exceeds its row limit."""


def derive_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. An expression may reference new columns defined earlier in the same call."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def project(rows: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` columns and append computed ones."""
    return rows.selectExpr(
        *map(quote, kept),
        *(f"{expr} AS {quote(name)}" for name, expr in columns.items()),
    )


def summarize(
    rows: DataFrame, group_cols: Sequence[str], /, **columns: str
) -> DataFrame:
    """Group by ``group_cols`` and compute the named aggregates."""
    aggregates = [F.expr(f"{expr} AS {quote(name)}") for name, expr in columns.items()]
    return rows.groupBy(*map(quote, group_cols)).agg(*aggregates)


def melt(
    rows: DataFrame,
    features: Sequence[str],
    keep: Sequence[str] = (),
    kind: str = "double",
) -> DataFrame:
    """Unpivot ``features`` to long format: the ``keep`` columns, ``feature`` and ``value``. Nulls are preserved."""
    stack_args = ", ".join(
        f"{literal(name)}, CAST({quote(name)} AS {kind})" for name in features
    )
    return rows.selectExpr(
        *map(quote, keep), f"stack({len(features)}, {stack_args}) AS (feature, value)"
    )


def explode_subgroups(
    rows: DataFrame, dimensions: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    """Explode each row into one per ``dimension`` with a non-null ``subgroup``, so one pass covers all dimensions."""
    subgroups_expr = array(
        struct(dimension=literal(name), subgroup=f"string({expr})")
        for name, expr in dimensions.items()
    )
    return rows.selectExpr(*map(quote, keep), f"inline({subgroups_expr})").where(
        "subgroup IS NOT NULL"
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of settings or results, embedded in the query plan as a local relation."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def fill_missing_keys(
    results_df: DataFrame,
    key_cols: Sequence[str],
    expected_keys: Iterable[Sequence],
    **defaults,
) -> DataFrame:
    """Return one row per expected key, using ``defaults`` or nulls for keys with no data.

    ``results_df`` must have at most one row per expected key and no other rows, which bounds the broadcast size.
    """
    key_schema = StructType([results_df.schema[key] for key in key_cols])
    joined_df = create_local_table(
        results_df.sparkSession, expected_keys, key_schema
    ).join(results_df.hint("broadcast"), list(key_cols), "left")
    return joined_df.fillna(defaults) if defaults else joined_df


def fill_missing_features(
    results_df: DataFrame, features: Iterable[str], **defaults
) -> DataFrame:
    return fill_missing_keys(
        results_df, ["feature"], [(name,) for name in features], **defaults
    )


def spread(stored_df: DataFrame, key: str = KEY) -> DataFrame:
    """Hash-repartition a materialized table by ``key`` across all cores if it has fewer partitions than cores.

    This improves parallelism before expensive per-row work. Large tables have enough partitions and are not shuffled.
    """
    parallelism = stored_df.sparkSession.sparkContext.defaultParallelism
    return (
        stored_df.repartition(parallelism, quote(key))
        if stored_df.rdd.getNumPartitions() < parallelism
        else stored_df
    )


def collect_bounded(
    rows: DataFrame, description: str, limit: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect a small table, raising ``TooManyRowsError`` if it exceeds ``limit``. Fetches at most ``limit`` + 1 rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise TooManyRowsError(f"Expected at most {limit} {description}.")
    return collected


def fits_broadcast(spark: SparkSession, n_rows: int) -> bool:
    return n_rows <= int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow join input and add a broadcast hint if its row count is within the limit.

    Otherwise the join falls back to a shuffle, which splits skewed partitions.
    """
    rows = checkpoint(rows)
    return (
        rows.hint("broadcast")
        if fits_broadcast(rows.sparkSession, rows.count())
        else rows
    )
