"""Ranks and running totals that avoid processing a large group in a single task.

A standard window function processes each group in one task. Here group sizes are checked first, and if any
is large the data is split into ordered slices. Windows are evaluated per slice, and each slice's total is
applied as an offset to later slices by joining a table with one row per group and slice.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from cohortwise.functions.expressions import column_list, bucketize, over, quote
from cohortwise.operators.frames import derive_columns, project, summarize
from cohortwise.operators.joins import lookup_join, get_max_task_rows
from cohortwise.protocol import SEED
from cohortwise.sources.storage import checkpoint

MAX_SLICES = 32_768
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 16


def _get_size_and_slice_count(df: DataFrame, by: Sequence[str]) -> tuple[int, int]:
    """Return the row count and the number of slices.

    Uses one slice if every group fits in a task; otherwise several per task, so hash partitioning stays balanced.
    """
    max_task_rows = get_max_task_rows(df.sparkSession)
    n_rows = df.count()
    if n_rows <= max_task_rows or (
        by
        and summarize(df, by, _n="count(*)").filter(f"_n > {max_task_rows}").isEmpty()
    ):
        return n_rows, 1
    return n_rows, min(MAX_SLICES, math.ceil(_SLICES_PER_TASK * n_rows / max_task_rows))


def compute_slice_boundaries(
    df: DataFrame, by: Sequence[str], value_col: str
) -> list[float]:
    """Sample boundaries that split a checkpointed DataFrame evenly. They affect load balance, never results."""
    n_rows, n_slices = _get_size_and_slice_count(df, by)
    if n_slices == 1:
        return []
    sample_size = n_slices * _SAMPLES_PER_SLICE
    sample_df = (
        project(df, value_col)
        .sample(min(1.0, sample_size / n_rows), seed=SEED)
        .limit(2 * sample_size)
    )
    sample = sorted(row[0] for row in sample_df.collect())
    return sorted({sample[len(sample) * i // n_slices] for i in range(1, n_slices)})


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending order within their groups. The sort keys must be unique within a group."""

    _rows: DataFrame
    _by: Sequence[str]
    _keys: Sequence[str]

    @classmethod
    def by_value(cls, df: DataFrame, by: Sequence[str], value_col: str) -> Self:
        """Order by a single non-null numeric column. Assigning slices requires no shuffle."""
        df = checkpoint(df)
        boundaries = compute_slice_boundaries(df, by, value_col)
        return cls(
            (
                _with_slice_keys(df, by, bucketize(quote(value_col), boundaries))
                if boundaries
                else df
            ),
            by,
            [value_col],
        )

    @classmethod
    def by_keys(
        cls, df: DataFrame, by: Sequence[str], sort_keys: Sequence[str]
    ) -> Self:
        """Order by columns of any type. Slices are range partitions, checkpointed to keep them stable."""
        df = checkpoint(df)
        _, n_slices = _get_size_and_slice_count(df, by)
        if n_slices > 1:
            partitioned_df = df.repartitionByRange(
                n_slices, *map(quote, [*by, *sort_keys])
            )
            df = checkpoint(
                _with_slice_keys(partitioned_df, by, "spark_partition_id()")
            )
        return cls(df, by, sort_keys)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_group", "_slice") if self._is_sliced else self._rows

    @property
    def _is_sliced(self) -> bool:
        return "_slice" in self._rows.columns

    def running_sums(self, descending: bool = False, **exprs: str) -> Self:
        """For each expression, add its inclusive running sum ``cum_<name>`` and its group total ``total_<name>``."""
        running_window = self._window(descending, "ROWS UNBOUNDED PRECEDING")
        running_exprs = {
            f"cum_{name}": f"sum({expr}) {running_window}"
            for name, expr in exprs.items()
        }
        if not self._is_sliced:
            group_window = self._window(
                descending, "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
            )
            total_exprs = {
                f"total_{name}": f"sum({expr}) {group_window}"
                for name, expr in exprs.items()
            }
            return self._with(running_exprs | total_exprs)
        slice_aggs = {}
        for name, expr in exprs.items():
            slice_aggs[f"_before_{name}"] = (
                f"sum(sum({expr})) {_preceding_slices_window(descending)}"
            )
            slice_aggs[f"total_{name}"] = f"sum(sum({expr})) {over(['_group'])}"
            running_exprs[f"cum_{name}"] += f" + coalesce(_before_{name}, 0)"
        return self._with(running_exprs, slice_aggs)

    def running_min(
        self,
        output_col: str,
        expr: str,
        descending: bool = False,
        inclusive: bool = True,
    ) -> Self:
        """Add the running minimum of ``expr``, including the current row if ``inclusive``."""
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if inclusive else '1 PRECEDING'}"
        min_expr = f"min({expr}) {self._window(descending, frame)}"
        if not self._is_sliced:
            return self._with({output_col: min_expr})
        slice_aggs = {
            "_before": f"min(min({expr})) {_preceding_slices_window(descending)}"
        }
        return self._with({output_col: f"least({min_expr}, _before)"}, slice_aggs)

    def _window(self, descending: bool, frame: str) -> str:
        order_by = ", ".join(
            f"{quote(key)} {'DESC' if descending else 'ASC'}" for key in self._keys
        )
        return over(
            ["_group", "_slice"] if self._is_sliced else self._by, order_by, frame
        )

    def _with(
        self, columns: dict[str, str], slice_aggs: dict[str, str] | None = None
    ) -> Self:
        if slice_aggs is None:
            return replace(self, _rows=derive_columns(self._rows, **columns))
        slice_stats = summarize(self._rows, ["_group", "_slice"], **slice_aggs)
        df = derive_columns(
            self._rows.join(slice_stats, ["_group", "_slice"]), **columns
        )
        return replace(
            self, _rows=df.drop(*(name for name in slice_aggs if name.startswith("_")))
        )


def _with_slice_keys(df: DataFrame, by: Sequence[str], slice_expr: str) -> DataFrame:
    # Nulls compare equal inside a struct, so wrapping the group keys makes the join null-safe.
    return derive_columns(
        df, _group=f"struct({column_list(by)})" if by else "0", _slice=slice_expr
    )


def _preceding_slices_window(descending: bool) -> str:
    order_by = "_slice DESC" if descending else "_slice"
    return over(
        ["_group"], order_by, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, ascending by ``order_by``. Negate an expression to sort descending."""
    sort_keys = {f"_key_{i}": expr for i, expr in enumerate(order_by)}
    numbered_df = (
        OrderedRows.by_keys(derive_columns(df, **sort_keys), by, list(sort_keys))
        .running_sums(rows="1")
        .rows
    )
    return numbered_df.withColumnRenamed("cum_rows", output_col).drop(
        "total_rows", *sort_keys
    )


def ranked_counts(
    df: DataFrame,
    by: Sequence[str],
    value_expr: str,
    is_first_sample: str,
    **extra_sums: str,
) -> DataFrame:
    """Aggregate two samples to one row per group and distinct ``value``, the input to every rank statistic.

    ``n_a`` counts the rows where ``is_first_sample`` is true and ``n_b`` those where it is false. Rows where
    either expression is null are dropped. Both counts, and each of ``extra_sums``, get ``cum_`` and ``total_``
    columns computed in ascending order of value.
    """
    samples_df = project(df, *by, value=f"double({value_expr})", _first=is_first_sample)
    samples_df = samples_df.filter("value IS NOT NULL AND _first IS NOT NULL")
    counts = summarize(
        samples_df, [*by, "value"], n_a="count_if(_first)", n_b="count_if(NOT _first)"
    )
    return (
        OrderedRows.by_value(counts, by, "value")
        .running_sums(a="n_a", b="n_b", **extra_sums)
        .rows
    )


# Percentile rank: the average rank of tied values divided by the total count. Requires running sums of the count n.
PERCENTILE_EXPR = "(cum_n - (n - 1) / 2) / total_n"


def percentile_rank(
    df: DataFrame, value_col: str, /, **groupings: Sequence[str]
) -> DataFrame:
    """For each named grouping, add the row's rank by ``value_col`` divided by its group's size.

    Ties get their average rank. The result is null if the value or any grouping key is null.
    """
    ranked_df = df
    for name, by in groupings.items():
        keys = [*by, value_col]
        counts = summarize(df.dropna(subset=keys), keys, n="count(*)")
        ranks = OrderedRows.by_value(counts, by, value_col).running_sums(n="n").rows
        ranked_df = lookup_join(
            ranked_df, project(ranks, *keys, **{name: PERCENTILE_EXPR}), keys, "left"
        )
    return ranked_df


def top_k(
    df: DataFrame, by: Sequence[str], order_by: str, k: int, output_col: str
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered from 1. Spark applies the limit per task before the shuffle."""
    return derive_columns(
        df, **{output_col: f"row_number() {over(by, order_by)}"}
    ).filter(f"{quote(output_col)} <= {k}")
