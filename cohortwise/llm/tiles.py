"""Blockwise pairwise comparison of rows. A *tile* is a pair of blocks, processed by a single task."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.operators.frames import derive_columns
from cohortwise.session import parallelism

TASK_BYTES = 16 << 20
MAX_TASKS = 100_000


def explode_to_tiles(df: DataFrame, n_partners: int | str) -> DataFrame:
    """Replicate each row to the tiles (``low``, ``high``) pairing its ``block`` with the first ``n_partners`` blocks."""
    exploded = derive_columns(df, partner=f"explode(sequence(0, {n_partners} - 1))")
    return derive_columns(
        exploded, low="least(block, partner)", high="greatest(block, partner)"
    ).drop("partner")


def map_tiles(
    tiles: DataFrame,
    keys: Sequence[str],
    n_bytes: int,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each tile. ``n_bytes`` is the total size of all tiles.

    The partition count is set explicitly because tiles are compute-heavy for their size, so Spark would otherwise
    coalesce them into too few tasks.
    """
    n_tasks = min(
        max(parallelism(tiles.sparkSession), math.ceil(n_bytes / TASK_BYTES)), MAX_TASKS
    )
    grouped = tiles.repartition(n_tasks, *keys).groupBy(*keys)
    return grouped.applyInArrow(lambda tile: compare(tile.combine_chunks()), schema)


def panel_pairs[T](
    tile: pa.Table, size: int, prepare: Callable[[np.ndarray], T]
) -> Iterator[tuple[np.ndarray, T, np.ndarray, T]]:
    """Split a tile's blocks into panels of ``size`` rows and yield each pair's row indices and prepared values once."""

    def build_panels(block: int) -> list[tuple[np.ndarray, T]]:
        row_indices = np.flatnonzero(tile["block"].to_numpy() == block)
        chunks = (
            row_indices[start : start + size]
            for start in range(0, len(row_indices), size)
        )
        return [(chunk, prepare(chunk)) for chunk in chunks]

    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left_panels = build_panels(low)
    right_panels = left_panels if low == high else build_panels(high)
    for i, left in enumerate(left_panels):
        for right in right_panels[i if low == high else 0 :]:
            yield *left, *right
