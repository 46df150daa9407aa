"""Range lookups implemented as a binned equi-join instead of a nested loop join."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from cohortwise.functions.expressions import quote
from cohortwise.operators.frames import (
    derive_columns,
    fits_broadcast,
    project,
    summarize,
)
from cohortwise.operators.joins import broadcast_join, salted_join


@dataclass(frozen=True)
class RangeTable:
    """Lookup table of ``[low, high)`` ranges that do not overlap within a group. Other columns are the payload.

    A null ``high`` means the range has no upper bound. The table is read more than once, so pass a stored or
    checkpointed DataFrame. ``cell`` builds a SQL expression that maps a value to an integer cell index and
    must be monotonically non-decreasing. That index is the join key, so choose it to leave only a few ranges
    in each cell.
    """

    ranges: DataFrame
    by: Sequence[str]
    cell: Callable[[str], str]

    def attach(self, df: DataFrame, value_col: str) -> DataFrame:
        """Add the payload of the range containing ``value_col`` in the row's group, or nulls if none matches."""
        max_cell, n_cells, cells = self._cells
        value_col = quote(value_col)
        binned_df = derive_columns(
            df,
            _cell=f"IF({value_col} IS NULL, NULL, least({self.cell(value_col)}, {max_cell}))",
        )
        in_range = (
            f"{value_col} >= _range.low AND coalesce({value_col} < _range.high, true)"
        )
        join_fn = (
            broadcast_join if fits_broadcast(df.sparkSession, n_cells) else salted_join
        )
        return join_fn(binned_df, cells, [*self.by, "_cell"], "left", in_range).drop(
            "_range", "_cell"
        )

    @cached_property
    def _cells(self) -> tuple[int, int, DataFrame]:
        """The maximum cell index, the exploded row count, and the ranges exploded to one row per overlapping cell.

        Higher cell indexes are clamped to the maximum on lookup.
        """
        first_cell = self.cell("low")
        last_cell = self.cell("coalesce(high, low)")
        stats = summarize(
            self.ranges,
            [],
            top=f"coalesce(max({last_cell}), 0)",
            bounded=f"coalesce(sum({last_cell} - {first_cell} + 1), 0)",
            open=f"coalesce(count_if(high IS NULL) * max({last_cell}) - sum(IF(high IS NULL, {last_cell}, 0)), 0)",
        ).first()
        cells = project(
            self.ranges,
            *(name for name in self.ranges.columns if name not in ("low", "high")),
            _range="struct(low, high)",
            _cell=f"explode(sequence({first_cell}, IF(high IS NULL, {stats.top}, {last_cell})))",
        )
        return stats.top, stats.bounded + stats.open, cells
