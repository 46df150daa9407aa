"""One-hot encoding of categorical columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.expressions import array, count_true, literal, lookup, quote
from cohortwise.operators.frames import (
    TooManyRowsError,
    collect_bounded,
    derive_columns,
    melt,
    project,
    create_local_table,
    summarize,
)
from cohortwise.operators.joins import broadcast_join, is_broadcastable, salted_join
from cohortwise.operators.ordering import with_row_number
from cohortwise.operators.stage import Stage
from cohortwise.sources.storage import (
    checkpoint,
    read_json,
    recover_table,
    replace_table,
    write_json,
)

# Models store a parameter and a name per level, so their cardinality is capped. Encoding itself has no limit.
MAX_MODEL_LEVELS = 1_000_000
_LEVELS_SCHEMA = "feature string, level string, position int"


@dataclass(frozen=True)
class CategoryEncoder(Stage):
    """One-hot encodes categorical columns, ordering indicators by column and then by level in code-point order.

    Adds four columns: ``all_levels`` holds every indicator, ``drop_first`` omits each column's first level,
    ``active_names`` lists the indicators set to 1, and ``n_unseen`` counts values not seen during fitting.
    Unseen values encode as all zeros. So do nulls, unless ``fill_nulls`` imputes them with the mode.

    Every distinct value is a level. ``levels`` is kept as a DataFrame and joined to the input to look up
    positions. ``sizes`` holds each column's cardinality.
    """

    sizes: dict[str, int]
    fills: dict[str, str | None]
    levels: DataFrame

    @classmethod
    def fit(
        cls, rows: DataFrame, columns: Sequence[str], fill_nulls: bool = False
    ) -> Self:
        values_df = melt(rows, columns, kind="string").filter("value IS NOT NULL")
        counts_df = summarize(values_df, ["feature", "value"], n="count(*)")
        indexed_df = checkpoint(
            with_row_number(counts_df, ["feature"], ["value"], "place")
        )
        column_stats_df = summarize(
            indexed_df,
            ["feature"],
            size="count(*)",
            mode="min(struct(-n, value)).value",
        )
        sizes = dict.fromkeys(columns, 0)
        fills = dict.fromkeys(columns)
        for name, size, mode in collect_bounded(column_stats_df, "categorical columns"):
            sizes[name], fills[name] = size, mode if fill_nulls else None
        return cls(
            sizes,
            fills,
            project(indexed_df, "feature", level="value", position="int(place - 1)"),
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        indexed_df, position_cols = self._with_positions(rows)
        one_hot_exprs = []
        active_name_exprs = []
        unseen_conditions = []
        for (name, size), position_col in zip(self.sizes.items(), position_cols):
            leading_zeros = f"array_repeat(0, coalesce({position_col}, {size}))"
            one_hot_exprs.append(
                f"IF({position_col} IS NULL, {leading_zeros}, {leading_zeros} || {_one_hot_suffix_expr(size, position_col)})"
            )
            active_name_exprs.append(
                f"IF({position_col} IS NULL, NULL, {literal(name + '_')} || {self._filled(name)})"
            )
            unseen_conditions.append(
                f"{quote(name)} IS NOT NULL AND {position_col} IS NULL"
            )
        encoded_df = derive_columns(
            indexed_df,
            all_levels=" || ".join(one_hot_exprs),
            drop_first=" || ".join(
                f"slice({expr}, 2, {size})"
                for expr, size in zip(one_hot_exprs, self.sizes.values())
            ),
            active_names=f"array_compact({array(active_name_exprs)})",
            n_unseen=count_true(unseen_conditions),
        )
        return encoded_df.drop(*position_cols)

    def with_indicator_positions(
        self, rows: DataFrame, output_col: str, drop_first: bool = False
    ) -> DataFrame:
        """Add a sparse encoding: the index of each column's active indicator, or -1 if none is active."""
        indexed_df, position_cols = self._with_positions(rows)
        column_offsets = zip(position_cols, self._offsets(drop_first).values())
        indices_expr = array(
            f"IF({position} >= {int(drop_first)}, {position} + {offset}, -1)"
            for position, offset in column_offsets
        )
        return derive_columns(indexed_df, **{output_col: indices_expr}).drop(
            *position_cols
        )

    def with_level_numbers(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add one global level index per column. Each column's range ends with an extra index for unmatched values."""
        indexed_df, position_cols = self._with_positions(rows)
        column_ranges = zip(self._first_numbers, position_cols, self.sizes.values())
        indices_expr = array(
            f"{start} + coalesce({position}, {size})"
            for start, position, size in column_ranges
        )
        return derive_columns(indexed_df, **{output_col: indices_expr}).drop(
            *position_cols
        )

    @property
    def n_level_numbers(self) -> int:
        if self.width() > MAX_MODEL_LEVELS:
            raise TooManyRowsError(
                f"Expected at most {MAX_MODEL_LEVELS} category levels in a model."
            )
        return self._first_numbers[-1]

    def indicators(self, counts: np.ndarray, for_model: bool) -> np.ndarray:
        """Map each global level index to its indicator index, or -1, as if fitted on a subset with these level counts.

        ``for_model`` applies both ``fill_nulls`` and ``drop_first``.
        """
        mappings, width = [], 0
        for level_counts in self._by_column(counts).values():
            encoded_levels = np.flatnonzero(level_counts)[int(for_model) :]
            positions = np.full(len(level_counts) + 1, -1, np.int32)
            positions[encoded_levels], width = width + np.arange(
                len(encoded_levels)
            ), width + len(encoded_levels)
            if for_model and level_counts.any():
                positions[-1] = positions[level_counts.argmax()]
            mappings.append(positions)
        return np.concatenate(mappings)

    def restricted(self, counts: np.ndarray, fill_nulls: bool) -> Self:
        """Build an encoder for a subset of rows from its counts per global level index, without rescanning the rows."""
        counts_by_column = self._by_column(counts)
        mode_positions = {
            name: int(level_counts.argmax())
            for name, level_counts in counts_by_column.items()
            if fill_nulls and level_counts.any()
        }
        is_mode = f"position = {lookup('feature', mode_positions)}"
        fills = dict(
            collect_bounded(
                self.levels.filter(is_mode).select("feature", "level"),
                "categorical columns",
            )
        )
        position_mapping = [
            (name, int(old), new)
            for name, level_counts in counts_by_column.items()
            for new, old in enumerate(np.flatnonzero(level_counts))
        ]
        mapping_df = create_local_table(
            self.levels.sparkSession,
            position_mapping,
            "feature string, position int, renumbered int",
        )
        reindexed_df = self.levels.join(mapping_df, ["feature", "position"])
        levels_df = project(reindexed_df, "feature", "level", position="renumbered")
        sizes = {
            name: int(np.count_nonzero(level_counts))
            for name, level_counts in counts_by_column.items()
        }
        return type(self)(sizes, dict.fromkeys(sizes) | fills, levels_df)

    def width(self, drop_first: bool = False) -> int:
        return sum(max(size - drop_first, 0) for size in self.sizes.values())

    def positions(self, drop_first: bool = False) -> DataFrame:
        """Return each indicator's zero-based ``position`` and its ``name``."""
        encoded_levels_df = self.levels.filter(f"position >= {int(drop_first)}")
        offsets = self._offsets(drop_first)
        return project(
            encoded_levels_df,
            position=f"position + {lookup('feature', offsets)}",
            name="feature || '_' || level",
        )

    def names(self, drop_first: bool = False) -> list[str]:
        """Collect the indicator names in position order. Intended for models, which already hold a parameter for each."""
        indicator_rows = collect_bounded(
            self.positions(drop_first), "category levels in a model", MAX_MODEL_LEVELS
        )
        return [name for _, name in sorted(indicator_rows)]

    def save(self, spark: SparkSession, folder: str) -> None:
        replace_table(spark, f"{folder}/levels", self.levels.write.parquet)
        write_json(
            spark, self._document(folder), {"sizes": self.sizes, "fills": self.fills}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        metadata = read_json(spark, cls._document(folder))
        levels_df = spark.read.schema(_LEVELS_SCHEMA).parquet(
            recover_table(spark, f"{folder}/levels")
        )
        return cls(metadata["sizes"], metadata["fills"], levels_df)

    def _with_positions(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Join each value to its position within its column's levels. Return the result and the new column names."""
        join_fn = broadcast_join if self._has_few_levels else salted_join
        position_cols = [f"_position_{i}" for i in range(len(self.sizes))]
        for name, position_col in zip(self.sizes, position_cols):
            lookup_df = (
                self.levels.filter(f"feature = {literal(name)}")
                .drop("feature")
                .toDF("_level", position_col)
            )
            rows = join_fn(
                derive_columns(rows, _level=self._filled(name)),
                lookup_df,
                ["_level"],
                "left",
            )
        return rows.drop("_level"), position_cols

    def _offsets(self, drop_first: bool) -> dict[str, int]:
        """Return the per-column offset that converts a level's position to its indicator index."""
        offsets, start = {}, 0
        for name, size in self.sizes.items():
            offsets[name], start = start - drop_first, start + max(size - drop_first, 0)
        return offsets

    def _filled(self, name: str) -> str:
        return f"coalesce(string({quote(name)}), {literal(self.fills[name])})"

    def _by_column(self, counts: np.ndarray) -> dict[str, np.ndarray]:
        return {
            name: counts[start:][:size]
            for (name, size), start in zip(self.sizes.items(), self._first_numbers)
        }

    @property
    def _first_numbers(self) -> list[int]:
        return list(accumulate((size + 1 for size in self.sizes.values()), initial=0))

    @cached_property
    def _has_few_levels(self) -> bool:
        return is_broadcastable(self.levels)


def _one_hot_suffix_expr(size: int, position_col: str) -> str:
    return f"array(1) || array_repeat(0, {size} - {position_col} - 1)"
