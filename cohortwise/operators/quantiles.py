"""Exact quantiles without sorting the data or buffering a column's values in a single task.

Spark's ``percentile`` buffers every distinct value of a group. Instead, the first pass builds a histogram
of narrow logarithmic cells and finds the cells that contain the target ranks. Later passes refine only
those cells, until each rank resolves to a single value. Two passes are typical and four suffice for 10^12
distinct values; only counts are shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from cohortwise.functions.expressions import number, over, quote
from cohortwise.operators.frames import (
    collect_bounded,
    derive_columns,
    melt,
    project,
    create_local_table,
    summarize,
)

CELLS_PER_OCTAVE = 128
CELLS_PER_REFINEMENT = 16_384
_MIN_EXPONENT = -1075


class _HistogramCell(NamedTuple):
    """A histogram cell with ``n`` of a group's values in ``[low, high]``. ``below`` counts the smaller values."""

    group: tuple
    low: float
    high: float
    below: int
    n: int

    def holds(self, rank: int) -> bool:
        return self.below <= rank < self.below + self.n

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the cell's bounds determine it, otherwise None."""
        if self.low == self.high or rank == self.below:
            return self.low
        return self.high if rank == self.below + self.n - 1 else None


def exact_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    probabilities: Sequence[float],
    per_octave: int = CELLS_PER_OCTAVE,
    weight: str = "1L",
) -> dict[tuple, list[float]]:
    """Compute each group's quantiles, interpolated linearly at rank 1 + q(n - 1).

    Grouping keys must have low cardinality, such as features or outcomes, but groups may be of any size.
    Null values, null grouping keys and groups without values are excluded. Raising ``per_octave`` makes the
    first pass more expensive, but can avoid a second pass for low-precision columns. ``weight`` is each
    row's frequency weight.
    """
    values_df = project(
        rows.dropna(subset=list(by)), *by, value=f"double({value})", weight=weight
    )
    cells, group_sizes = _compute_coarse_cells(values_df, by, probabilities, per_octave)
    positions = {
        group: [q * (size - 1) for q in probabilities]
        for group, size in group_sizes.items()
    }
    target_ranks = {
        group: {
            round_fn(position)
            for position in group_positions
            for round_fn in (math.floor, math.ceil)
        }
        for group, group_positions in positions.items()
    }
    resolved: dict[tuple, float] = {}
    while cells:
        unresolved = defaultdict(list)
        for cell in cells:
            for rank in filter(cell.holds, target_ranks[cell.group]):
                if (rank_value := cell.value_at(rank)) is None:
                    unresolved[cell].append(rank)
                else:
                    resolved[cell.group, rank] = rank_value
        cells = _refine_cells(values_df, by, unresolved) if unresolved else []

    def interpolate(group: tuple, position: float) -> float:
        low = resolved[group, math.floor(position)]
        high = resolved[group, math.ceil(position)]
        return low + (high - low) * (position - math.floor(position))

    return {
        group: [interpolate(group, position) for position in group_positions]
        for group, group_positions in positions.items()
    }


def column_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles of several columns in shared passes. An all-null column yields None for each."""
    quantiles = exact_quantiles(
        melt(rows, columns), ["feature"], "value", probabilities
    )
    return {
        name: quantiles.get((name,), [None] * len(probabilities)) for name in columns
    }


def quantile_table(
    rows: DataFrame, by: Sequence[str], value: str, **probabilities: float
) -> DataFrame:
    """Return ``exact_quantiles`` as a small broadcast-hinted DataFrame with one named column per probability."""
    quantiles = exact_quantiles(rows, by, quote(value), list(probabilities.values()))
    schema = _build_keyed_schema(
        rows, by, ", ".join(f"{name} double" for name in probabilities)
    )
    table = create_local_table(
        rows.sparkSession,
        [(*group, *values) for group, values in quantiles.items()],
        schema,
    )
    return table.hint("broadcast")


def _build_keyed_schema(
    rows: DataFrame, by: Sequence[str], extra_fields_ddl: str
) -> StructType:
    return StructType(
        [*(rows.schema[name] for name in by), *StructType.fromDDL(extra_fields_ddl)]
    )


def _compute_coarse_cells(
    values_df: DataFrame,
    by: Sequence[str],
    probabilities: Sequence[float],
    per_octave: int,
) -> tuple[list[_HistogramCell], dict[tuple, int]]:
    magnitude = f"floor((log2(abs(value)) - ({_MIN_EXPONENT})) * {per_octave})"
    cells = _count_cells(
        derive_columns(
            values_df, cell=f"IF(value = 0, 0D, signum(value) * {magnitude})"
        ),
        by,
    )
    cells = derive_columns(cells, total=f"sum(n) {over(by)}")
    contains_rank = " OR ".join(
        f"(ceil({number(q)} * (total - 1)) >= below AND floor({number(q)} * (total - 1)) < below + n)"
        for q in probabilities
    )
    cell_rows = collect_bounded(cells.filter(contains_rank), "quantile cells")
    return [_row_to_cell(row, by) for row in cell_rows], {
        _row_to_cell(row, by).group: row.total for row in cell_rows
    }


def _refine_cells(
    values_df: DataFrame, by: Sequence[str], unresolved: dict[_HistogramCell, list[int]]
) -> list[_HistogramCell]:
    schema = _build_keyed_schema(
        values_df,
        by,
        "start double, stop double, skipped long, size long, ranks array<long>",
    )
    parent_rows = [
        (*cell.group, cell.low, cell.high, cell.below, cell.n, ranks)
        for cell, ranks in unresolved.items()
    ]
    # All values in a cell have the same sign, so using it as a join key gives a hash join even without grouping keys.
    parent_df = derive_columns(
        create_local_table(values_df.sparkSession, parent_rows, schema),
        negative="start < 0",
    )
    joined_df = derive_columns(values_df, negative="value < 0").join(
        parent_df.hint("broadcast"), [*by, "negative"]
    )
    subcell_expr = f"floor((value - start) / (stop - start) * {CELLS_PER_REFINEMENT})"
    joined_df = derive_columns(
        joined_df.filter("value BETWEEN start AND stop"),
        cell=f"IF(size <= {CELLS_PER_REFINEMENT}, value, {subcell_expr})",
    )
    cells = derive_columns(
        _count_cells(joined_df, [*by, "skipped", "ranks"]), below="below + skipped"
    )
    cells = cells.filter("exists(ranks, rank -> rank >= below AND rank < below + n)")
    return [_row_to_cell(row, by) for row in collect_bounded(cells, "quantile cells")]


def _count_cells(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    cells = summarize(
        values_df, [*by, "cell"], n="sum(weight)", low="min(value)", high="max(value)"
    )
    valid_cells = cells.filter("low IS NOT NULL AND NOT isnan(low)")
    return derive_columns(
        valid_cells, below=f"sum(n) {over(by, 'cell', 'ROWS UNBOUNDED PRECEDING')} - n"
    )


def _row_to_cell(row: Row, by: Sequence[str]) -> _HistogramCell:
    return _HistogramCell(
        tuple(row[name] for name in by), row.low, row.high, row.below, row.n
    )
