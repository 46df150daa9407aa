"""Group near-duplicate embeddings by cosine similarity, using an int8 prefilter and double-precision verification.

A unit vector ``x`` is quantised as ``s q + e``, with int8 codes ``q`` and a residual of known norm. By
Cauchy-Schwarz

    |x . y - s t (q . r)| <= |e| + |f| + |e| |f|

for another vector ``y = t r + f``. Distinct vectors are partitioned into Voronoi ``cells``, and each also probes any
other cell close enough to contain a match. A cell's home and probing vectors are hashed into blocks. Each pairing of a
home block with another block is a *tile*, processed by one task that receives only the codes. The task selects the
candidates: vectors for which some dot product plus the error bound reaches the threshold. Only candidates are sent to
the tile at full precision, and only candidate pairs are recomputed, so there are no false negatives or false
positives. A tile outputs link counts and a spanning forest rather than individual pairs.

Cells prune most pairs when the vectors are clustered. Uniformly distributed high-dimensional vectors probe a large
fraction of the cells, so their cost is nearly quadratic in the number of vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.llm import ragged
from cohortwise.llm.batches import to_binary_array, flatten_bytes, with_computed_columns
from cohortwise.llm.cells import VoronoiCells
from cohortwise.llm.columns import column
from cohortwise.llm.components import UnionFind, connected_components
from cohortwise.llm.parcels import columns_to_numpy
from cohortwise.llm.tiles import explode_to_tiles, map_tiles, panel_pairs
from cohortwise.operators.blocks import group_positions, to_matrix
from cohortwise.operators.frames import derive_columns, project, summarize
from cohortwise.operators.joins import lookup_join
from cohortwise.sources.storage import checkpoint

PANEL_ROWS = 512
MAX_CELLS = 4096
# Centroids are fitted on a sample of at most this many values, with 8 to 128 vectors per centroid.
MAX_SAMPLE_VALUES = 2**23
_LEAST_SAMPLED, _MOST_SAMPLED = 8, 128
_ROW_OVERHEAD_BYTES = 96
# Sums of up to this many int8 products are exact in float32, which has a fast matrix multiplication.
_MAX_EXACT_DIMENSIONS = 2**24 // 127**2
# Covers float32 rounding in the scaling and comparison, whose relative error is below 1e-6.
_ROUNDING_TOLERANCE = 1e-5
# A pair of hashes identifies a distinct vector.
_KEY_COLS = ["key", "check"]
_CELL_COLS = ["length", "cell"]
_TILE_COLS = [*_CELL_COLS, "low", "high"]


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_values: int = 2**21,
    vectors_per_cell: int = 4096,
) -> DataFrame:
    """Return the integer ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag for each input row.

    ``n_links`` counts the other rows with a cosine similarity of at least ``threshold``. ``component_id`` is the
    smallest id in the connected component, and the row with that id is kept. A block holds at most about
    ``block_values`` values. Vectors of the most common length get one cell per ``vectors_per_cell`` vectors, and
    every other length gets a single cell.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. Neither does a row with
    a null id, which is kept and has a null component. Vectors of different lengths are never linked. Identical vectors
    always are, including duplicate rows, and rows that share an id share a component. Empty input returns no rows.
    """
    if not -1 < threshold <= 1:
        raise ValueError("The threshold must be above -1 and at most 1.")
    rows = vectors.select(
        column(id_col).cast("bigint").alias("vec_id"),
        column(vector_col).alias("vector"),
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    is_valid = f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    rows = derive_columns(
        rows,
        key=f"if({is_valid}, xxhash64(vector), NULL)",
        check="xxhash64(size(vector), vector)",
    )
    distinct = summarize(
        rows.filter("key IS NOT NULL"),
        _KEY_COLS,
        vec_id="min(vec_id)",
        copies="count(*)",
        vector="any_value(vector)",
    )
    distinct = checkpoint(distinct)
    assignments = checkpoint(
        _assign_cells(distinct, _fit_cells(distinct, threshold, vectors_per_cell))
    )
    candidates = _find_candidates(assignments, threshold, block_values).join(
        distinct, _KEY_COLS
    )
    candidates = candidates.join(
        assignments.select(*_KEY_COLS, "home", "visits"), _KEY_COLS
    )

    def verify_candidates(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile.combine_chunks(), threshold)

    schema = "key bigint, check bigint, vec_id bigint, n_links bigint, root bigint"
    matches = checkpoint(
        candidates.groupBy(*_TILE_COLS).applyInArrow(verify_candidates, schema)
    )
    link_totals = summarize(
        matches, _KEY_COLS, original="min(vec_id)", n_links="sum(n_links)"
    )
    row_links = checkpoint(
        lookup_join(rows.drop("vector"), link_totals, _KEY_COLS, "left").drop(
            *_KEY_COLS
        )
    )
    components = connected_components(
        matches.select("vec_id", "root").union(row_links.select("vec_id", "original"))
    )
    labelled = lookup_join(
        row_links, components.toDF("vec_id", "root"), ["vec_id"], "left"
    )
    return project(
        labelled,
        "vec_id",
        n_links="coalesce(n_links, 0)",
        component_id="coalesce(root, vec_id)",
        kept="root IS NULL",
    )


def _fit_cells(
    distinct: DataFrame, threshold: float, vectors_per_cell: int
) -> VoronoiCells | None:
    """Fit cells on a hash-based sample of the most common vector length, aiming for at least one cell per core."""
    length_counts = summarize(
        project(distinct, length="size(vector)"), ["length"], n_vectors="count(*)"
    )
    n_vectors, length = length_counts.selectExpr(
        "max(struct(n_vectors, length))"
    ).first()[0] or (0, 1)
    n_cores = distinct.sparkSession.sparkContext.defaultParallelism
    max_sample_size = min(MAX_SAMPLE_VALUES // length, n_vectors)
    n_cells = min(
        max(math.ceil(n_vectors / vectors_per_cell), n_cores),
        max_sample_size // _LEAST_SAMPLED,
        MAX_CELLS,
    )
    if n_cells < 2:
        return None
    sample_size = min(n_cells * _MOST_SAMPLED, max_sample_size)
    eligible = derive_columns(
        distinct.filter(f"size(vector) = {length}"),
        lot="pmod(key, 1000000000000) / 1e12",
    )
    sample = (
        eligible.filter(f"lot < {2 * sample_size} / {n_vectors}")
        .orderBy("lot")
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    return VoronoiCells.fit(
        QuantisedVectors.of(to_matrix(sample["vector"].combine_chunks())).units,
        n_cells,
        threshold,
    )


def _assign_cells(distinct: DataFrame, cells: VoronoiCells | None) -> DataFrame:
    """Quantise each vector and assign its ``home`` cell and the other cells it probes (``visits``)."""
    schema = "codes binary, scale double, error double, home smallint, visits array<smallint>"
    quantised = with_computed_columns(
        distinct, column("vector"), schema, partial(_quantise, cells=cells)
    )
    return derive_columns(quantised, length="length(codes)").drop("vector", "vec_id")


def _find_candidates(
    assignments: DataFrame, threshold: float, block_values: int
) -> DataFrame:
    """Return the keys of candidate vectors with their tiles. Probing vectors are never compared with each other."""
    members = derive_columns(
        assignments, cell="explode(array_append(visits, home))"
    ).drop("visits")
    cell_sizes = summarize(
        members,
        _CELL_COLS,
        own="count_if(cell = home)",
        visiting="count_if(cell != home)",
    ).filter("own > 0")
    block_count_exprs = {
        f"n_{side}": f"int(ceil({side} * length / {block_values}))"
        for side in ("own", "visiting")
    }
    cell_sizes = checkpoint(derive_columns(cell_sizes, **block_count_exprs))
    shuffle_bytes_expr = f"sum(double(own * (n_own + n_visiting) + visiting * n_own) * (length + {_ROW_OVERHEAD_BYTES}))"
    blocks = derive_columns(
        lookup_join(
            members, cell_sizes.select(*_CELL_COLS, *block_count_exprs), _CELL_COLS
        ),
        block="int(if(cell = home, pmod(key, n_own), n_own + pmod(key, n_visiting)))",
        n_partners="if(cell = home, n_own + n_visiting, n_own)",
    )
    tiles = explode_to_tiles(blocks, "n_partners").drop(
        "home", "n_partners", *block_count_exprs
    )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.select([*_KEY_COLS, *_TILE_COLS, "block"]).filter(
            _candidate_mask(tile, threshold)
        )

    schema = "key bigint, check bigint, length int, cell smallint, low int, high int, block int"
    return map_tiles(
        tiles,
        _TILE_COLS,
        cell_sizes.selectExpr(shuffle_bytes_expr).first()[0] or 0,
        filter_candidates,
        schema,
    )


@dataclass(frozen=True)
class Int8Codes:
    """The int8 ``codes`` of unit vectors, with each vector's ``scale`` and residual norm (``error``)."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    def may_reach(self, other: Self, threshold: float) -> np.ndarray:
        """Return a (self, other) mask of the pairs whose cosine similarity upper bound reaches the threshold."""
        dtype = (
            np.float32 if self.codes.shape[1] <= _MAX_EXACT_DIMENSIONS else np.float64
        )
        upper_bound = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        upper_bound *= self.scale.astype(dtype)[:, None]
        upper_bound *= other.scale.astype(dtype)
        upper_bound += (other.error * (1 + self.error.max())).astype(dtype)
        return (
            upper_bound
            >= (threshold - self.error - _ROUNDING_TOLERANCE).astype(dtype)[:, None]
        )


@dataclass(frozen=True)
class QuantisedVectors(Int8Codes):
    """Int8 codes together with the full-precision unit vectors (``units``) they approximate."""

    units: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Self:
        # Divide by the largest magnitude first so that squaring does not overflow or underflow.
        vectors = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        units = vectors / norms
        codes = np.rint(vectors * 127).astype(np.int8)
        scale = 1 / (127 * norms)
        return cls(
            codes, scale.ravel(), np.linalg.norm(units - scale * codes, axis=1), units
        )


def _quantise(
    vectors: pa.Array, cells: VoronoiCells | None
) -> tuple[pa.Array | np.ndarray, ...]:
    lengths = vectors.value_lengths().to_numpy()
    bounds = ragged.bounds_from_lengths(lengths)
    codes, (scale, error) = np.empty(bounds[-1], np.int8), np.empty((2, len(vectors)))
    probes, (home_cells, n_probes) = np.empty(0, np.int16), np.zeros(
        (2, len(vectors)), np.int64
    )
    for length, rows in group_positions(lengths):
        group = QuantisedVectors.of(to_matrix(vectors.take(rows)))
        codes[bounds[rows, None] + np.arange(length)], scale[rows], error[rows] = (
            group.codes,
            group.scale,
            group.error,
        )
        if cells and length == cells.centres.shape[1]:
            home_cells[rows], probes, probe_bounds = cells.place(group.units)
            n_probes[rows] = np.diff(probe_bounds)
    probe_lists = pa.ListArray.from_arrays(ragged.bounds_from_lengths(n_probes), probes)
    return to_binary_array(codes, bounds), scale, error, home_cells, probe_lists


def _candidate_mask(tile: pa.Table, threshold: float) -> np.ndarray:
    """Flag the vectors that may have a link in a tile of codes. Exact duplicates count in the diagonal tile."""
    copies, scale, error = columns_to_numpy(tile, "copies", "scale", "error")
    codes = (
        flatten_bytes(tile["codes"].chunk(0))[0].view(np.int8).reshape(len(tile), -1)
    )
    is_candidate = (copies > 1) & (tile["low"][0] == tile["high"][0])
    for rows, left, columns, right in panel_pairs(
        tile, PANEL_ROWS, lambda idx: Int8Codes(codes[idx], scale[idx], error[idx])
    ):
        left_idx, right_idx = _candidate_pairs(left, right, threshold)
        is_candidate[rows[left_idx]] = is_candidate[columns[right_idx]] = True
    return is_candidate


def _candidate_pairs(
    left: Int8Codes, right: Int8Codes, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    mask = left.may_reach(right, threshold)
    return np.divmod(
        np.flatnonzero(np.triu(mask, 1) if left is right else mask), mask.shape[1]
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the vectors that have links in a tile, each with its link count and the id of its union-find root."""
    ids, copies = columns_to_numpy(tile, "vec_id", "copies")
    n_links = (copies - 1) * (tile["low"][0] == tile["high"][0])
    union_find = UnionFind(len(tile))
    for left_idx, right_idx in _links(tile, threshold):
        np.add.at(n_links, left_idx, copies[right_idx])
        np.add.at(n_links, right_idx, copies[left_idx])
        union_find.unite(left_idx, right_idx)
    result = {
        "key": tile["key"],
        "check": tile["check"],
        "vec_id": ids,
        "n_links": n_links,
        "root": ids[union_find.roots()],
    }
    return pa.table(result).filter(n_links > 0)


def _links(tile: pa.Table, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the linked pairs in a tile, one pair of panels at a time.

    Two vectors that probe each other's home cells are compared twice, so they count only in the lower-numbered cell.
    """
    vectors = to_matrix(tile["vector"].chunk(0))
    probes = tile["visits"].chunk(0)
    home_cells = tile["home"].to_numpy()
    cell = tile["cell"][0].as_py()
    for rows, left, columns, right in panel_pairs(
        tile, PANEL_ROWS, lambda idx: QuantisedVectors.of(vectors[idx])
    ):
        left_idx, right_idx = _candidate_pairs(left, right, threshold)
        if len(left_idx):
            is_linked = (
                _cosine_similarities(left.units, right.units, left_idx, right_idx)
                >= threshold
            )
            if (right_home_cells := home_cells[columns[right_idx]]).min() < cell:
                is_linked &= (right_home_cells > cell) | ~_probe_mask(
                    probes.take(rows)
                )[left_idx, right_home_cells]
            yield rows[left_idx[is_linked]], columns[right_idx[is_linked]]


def _probe_mask(probes: pa.ListArray) -> np.ndarray:
    """Return a (vector, cell) mask of the cells that each vector probes."""
    mask = np.zeros((len(probes), MAX_CELLS), bool)
    mask[probes.value_parent_indices().to_numpy(), probes.flatten().to_numpy()] = True
    return mask


def _cosine_similarities(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    chunks = (
        slice(start, start + PANEL_ROWS)
        for start in range(0, len(left_idx), PANEL_ROWS)
    )
    return np.concatenate(
        [np.vecdot(left[left_idx[chunk]], right[right_idx[chunk]]) for chunk in chunks]
    )
