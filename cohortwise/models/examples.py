"""Training data for solvers: feature vectors with sparse indicators, sharded and shared across any number of fits."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.functions.expressions import quote
from cohortwise.operators.blocks import to_matrix
from cohortwise.operators.frames import project
from cohortwise.operators.packing import PackedArray, pack, unpack
from cohortwise.operators.shards import Shards, compute_shard_count
from cohortwise.protocol import KEY, LABEL, SEED

PIECE_CELLS = 1 << 21
SMALL_CHUNK_ROWS = 2048

RowSelector = np.ndarray | slice
Batch = tuple[int, int]
FULL_BATCH = (0, 1)


class Vectors(NamedTuple):
    """Feature vectors with a few ``dense`` features followed by any number of sparse indicator features.

    Indicators are stored as ``positions`` and ``values`` in a small, fixed number of slots per row, so row size does
    not depend on the total number of indicators. Unused slots have the value 0.
    """

    dense: np.ndarray
    positions: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, dense: np.ndarray, active: np.ndarray | None = None) -> Self:
        """Build vectors from dense features and the positions of each row's ``active`` indicators, padded with -1."""
        active = np.empty((len(dense), 0), np.int32) if active is None else active
        return cls(dense, np.maximum(active, 0), (active >= 0).astype(np.float32))

    @classmethod
    def stack(cls, parts: Sequence[Self]) -> Self:
        dense = np.concatenate([part.dense for part in parts])
        n_slots = max(p.values.shape[1] for p in parts)
        start = 0
        stacked = cls(
            dense,
            np.zeros((len(dense), n_slots), np.int32),
            np.zeros((len(dense), n_slots), np.float32),
        )
        for _, positions, values in parts:
            region = np.s_[start : start + len(values), : values.shape[1]]
            stacked.positions[region], stacked.values[region], start = (
                positions,
                values,
                start + len(values),
            )
        return stacked

    def take(self, rows: RowSelector) -> Self:
        if (
            isinstance(rows, np.ndarray)
            and rows.dtype != bool
            and self.dense.flags.c_contiguous
        ):
            # For narrow rows, take() is several times faster than fancy indexing.
            return type(self)(*(array.take(rows, axis=0) for array in self))
        return type(self)(self.dense[rows], self.positions[rows], self.values[rows])

    def column(self, place: int) -> np.ndarray:
        if (position := place - self.dense.shape[1]) < 0:
            return np.ascontiguousarray(self.dense[:, place])
        return (self.values * (self.positions == position)).sum(axis=1)

    def used_positions(self) -> np.ndarray:
        return np.flatnonzero(np.bincount(self.positions[self.values != 0]))

    def matrix(self, positions: np.ndarray) -> np.ndarray:
        """Return a dense matrix of the dense features and the indicators at ``positions``."""
        (n_rows, n_dense), max_pos = self.dense.shape, max(
            self.positions.max(initial=0), positions.max(initial=0)
        )
        # Unselected indicators map to an extra last column, which is dropped on return.
        width = n_dense + len(positions) + 1
        columns = np.full(int(max_pos) + 1, width - 1)
        columns[positions] = n_dense + np.arange(len(positions))
        matrix = np.zeros((n_rows, width))
        row_offsets = np.arange(n_rows) * width
        matrix[:, :n_dense] = self.dense
        for slot_positions, slot_values in zip(self.positions.T, self.values.T):
            np.add.at(
                matrix.reshape(-1),
                row_offsets + columns.take(slot_positions),
                slot_values.astype(float),
            )
        return matrix[:, :-1]

    def pieces(self, start: int = 0) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield size-bounded chunks as (row slice, indices of the columns in use, dense matrix of those columns)."""
        (n_rows, n_dense), used = self.dense.shape, self.used_positions()
        if n_rows * (n_dense + len(used)) > PIECE_CELLS:
            yield from self.take(slice(n_rows // 2)).pieces(start)
            yield from self.take(slice(n_rows // 2, None)).pieces(start + n_rows // 2)
        else:
            yield slice(start, start + n_rows), np.append(
                np.arange(n_dense), n_dense + used
            ), self.matrix(used)

    def short_pieces(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Like ``pieces``, but with chunks small enough for a model's intermediate results to fit in the CPU cache."""
        for rows in even_slices(len(self.dense), len(self.dense) // SMALL_CHUNK_ROWS):
            yield from self.take(rows).pieces(rows.start)


class Examples(NamedTuple):
    """Training rows. ``draws`` are 64-bit hashes of the keys; ``is_spare`` marks rows held out for early stopping."""

    features: Vectors
    keys: np.ndarray
    targets: np.ndarray
    draws: np.ndarray
    is_spare: np.ndarray

    @classmethod
    def stack(cls, parts: Sequence[Self]) -> Self:
        features, *columns = zip(*parts)
        return cls(Vectors.stack(features), *map(np.concatenate, columns))

    def take(self, rows: RowSelector) -> Self:
        return type(self)(
            self.features.take(rows), *(column[rows] for column in self[1:])
        )

    def packed(self) -> list[PackedArray]:
        """Encode the rows in a compact, lossless form that ``unpacked`` decodes."""
        return [pack(array) for array in (*self.features, *self[1:])]

    @classmethod
    def unpacked(cls, packed: Sequence[PackedArray]) -> Self:
        dense, positions, values, *columns = map(unpack, packed)
        return cls(Vectors(dense, positions, values), *columns)


class ExampleProvider(Protocol):
    """Returns one shard's examples for a fit index. ``batch=(k, n)`` selects the k-th of n random mini-batches."""

    def __call__(self, fit: int, *, batch: Batch = FULL_BATCH) -> Examples: ...


def even_slices(n_rows: int, n_slices: int) -> list[slice]:
    """Split the rows into consecutive slices of nearly equal length. Always returns at least one slice."""
    n_slices = max(n_slices, 1)
    return [
        slice(n_rows * i // n_slices, n_rows * (i + 1) // n_slices)
        for i in range(n_slices)
    ]


def select_batch_rows(draws: np.ndarray, batch: Batch) -> RowSelector:
    batch_idx, n_batches = batch
    return (
        slice(None)
        if n_batches == 1
        else np.flatnonzero((draws >> 32) % n_batches == batch_idx)
    )


def precomputed_provider(
    fits: Sequence[Examples] | Mapping[int, Examples],
) -> ExampleProvider:
    return lambda fit, batch=FULL_BATCH: fits[fit].take(
        select_batch_rows(fits[fit].draws, batch)
    )


@dataclass(frozen=True)
class ExampleSets:
    """Sharded training data in which each block is an ``ExampleProvider``.

    ``widths`` holds the vector length of each fit; every vector begins with ``n_dense`` dense features. Solvers use
    ``starts`` to cache warm starts for later models trained on the same rows.
    """

    shards: Shards
    widths: Sequence[int]
    n_dense: int
    n_rows: int
    seed: int
    starts: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        target: str = LABEL,
        key: str = KEY,
        seed: int = SEED,
        is_spare: str = "false",
    ) -> Self:
        """Build a single-fit dataset from materialized rows with a dense ``features`` vector and unique integer key."""
        n_rows, width = rows.selectExpr(
            "count(*)", "coalesce(max(size(features)), 1)"
        ).first()
        shards = Shards.of(
            project(
                rows,
                "features",
                _is_spare=is_spare,
                **row_metadata_columns(key, target, seed),
            ),
            "_key",
            compute_shard_count(n_rows),
            partial(_single_fit_provider, width),
        )
        return cls(shards, [width], width, n_rows, seed)


def row_metadata_columns(key: str, target: str, seed: int) -> dict[str, str]:
    """Return SQL expressions for the key, target and random draw columns that ``read_row_metadata`` reads."""
    return {
        "_key": f"bigint({quote(key)})",
        "_target": f"double({quote(target)})",
        "_draw": f"xxhash64({seed}L, _key)",
    }


def read_row_metadata(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, targets, draws = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("_key", "_target", "_draw")
    )
    return keys, targets, draws.view(np.uint64)


def _single_fit_provider(width: int, batch: pa.RecordBatch) -> ExampleProvider:
    is_spare = batch["_is_spare"].to_numpy(zero_copy_only=False)
    return precomputed_provider(
        [
            Examples(
                Vectors.of(to_matrix(batch["features"], width)),
                *read_row_metadata(batch),
                is_spare,
            )
        ]
    )
