"""Distributed k-nearest-neighbour search by Euclidean distance, without an all-pairs comparison.

Rows are partitioned into blocks by k-means centroid, and each row first searches its own block. That gives it a radius
containing its true neighbours. No row of another centroid is closer than the hyperplane bisecting the two centroids,
so the row queries only the blocks whose hyperplane lies within its radius.

Each remote query shuffles a packed copy of the row, and more blocks mean more adjacent blocks to query. Block size
therefore grows with the table until a block fills a task. A task splits a large block into cells and prunes them by the
same rule. One matrix product prefilters a cell's pairs, and exact distances are computed only for the few that pass.

With a ``reach`` of 1 the search is exact. The default considers only hyperplanes within a fraction of the radius, as a
neighbour rarely lies directly across one. To avoid task skew, a centroid with many rows is split into many blocks, and
rows with enough exact duplicates have radius 0 and send no remote queries.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from cohortwise.models.examples import Examples, ExampleProvider, Vectors, even_slices
from cohortwise.operators.blocks import group_positions
from cohortwise.operators.packing import PackedArray, pack, unpack
from cohortwise.operators.shards import Shards
from cohortwise.session import parallelism

MAX_CENTROIDS = 65_536
LEAST_BLOCK_ROWS, MOST_BLOCK_ROWS = 2048, 65_536
SHARD_ROWS = 16_384
# A group exceeds this many blocks only once they reach the maximum block size.
SMALL_BLOCK_COUNT = 16
_KMEANS_ITERATIONS = 3
_DISTANCE_BATCH_SIZE = 1 << 16
_QUERY_BATCH_SIZE = 1 << 16
_REMOTE_QUERY_BATCH_SIZE = 1 << 14
# The prefilter uses this many of a block's most frequent indicators.
_PREFILTER_INDICATORS = 8
# A query with more prefilter candidates than this in a cell is compared with the whole cell.
_SMALL_CANDIDATE_COUNT = 16
# A block that would have at most this many cells is searched by brute force.
_SMALL_CELL_COUNT = 24

# (group number, block number within the group). Each group of rows is searched independently.
BlockKey = tuple[int, int]


@dataclass(frozen=True)
class SearchConfig:
    """The number of neighbours, the fraction of the radius to search, and the target block and cell sizes.

    By default the block size is derived from the row count.
    """

    k: int = 5
    reach: float = 0.45
    block_rows: int | None = None
    cell_rows: int = 256

    def rows_per_block(self, n_rows: int) -> int:
        return self.block_rows or min(
            max(n_rows // SMALL_BLOCK_COUNT, LEAST_BLOCK_ROWS), MOST_BLOCK_ROWS
        )


EXACT_SEARCH = SearchConfig(reach=1.0)


class BlockNeighbours(NamedTuple):
    """Search results for a block's ``rows``. ``nearest[i]`` indexes row i's neighbours in ``pool``, nearest first."""

    key: BlockKey
    rows: Examples
    pool: Examples
    nearest: np.ndarray


class _Centroids(NamedTuple):
    """A group's dense-feature centroids. Centroid c owns the blocks in ``[first_blocks[c], first_blocks[c + 1])``."""

    points: np.ndarray
    first_blocks: np.ndarray
    first_shard: int

    def blocks_of(self, rows: Examples) -> np.ndarray:
        labels = _assign_to_centroids(rows.features.dense, self.points)
        return (
            self.first_blocks[labels]
            + (rows.draws >> 32).astype(np.int64) % np.diff(self.first_blocks)[labels]
        )


class _LocalBlock(NamedTuple):
    """A block with its cell centroids, and the indices and squared distances of each row's local neighbours."""

    key: BlockKey
    rows: list[PackedArray]
    points: np.ndarray
    nearest: np.ndarray
    squares: np.ndarray


class _RemoteQuery(NamedTuple):
    """Query vectors and squared radii sent to another block. ``places`` holds their indices in the ``home`` block."""

    key: BlockKey
    home: BlockKey
    places: np.ndarray
    vectors: list[PackedArray]
    radii: np.ndarray


class _RemoteMatches(NamedTuple):
    """Deduplicated rows within the radii of remote queries. Query ``places[i]`` matched row ``found[i]``."""

    key: BlockKey
    rows: list[PackedArray]
    places: np.ndarray
    found: np.ndarray
    squares: np.ndarray


class _RadiusPrefilter:
    """Selects the rows of a block that may lie within a query's squared radius.

    There are no false negatives: the single-precision arithmetic allows for rounding error, and dropping rare
    indicators can only underestimate distances.
    """

    # Rows with a larger squared norm would overflow single precision, so they always pass.
    _LARGEST = 1e30

    def __init__(self, rows: Vectors, queries: Vectors, radii: np.ndarray):
        positions, counts = np.unique(
            rows.positions[rows.values != 0], return_counts=True
        )
        self._common = positions[
            np.argsort(-counts, kind="stable")[:_PREFILTER_INDICATORS]
        ]
        self._error = (
            2
            * (rows.dense.shape[1] + len(self._common) + 4)
            * float(np.finfo(np.float32).eps)
        )
        (self._rows, half_norms), (self._seekers, self._half_norms) = self._extended(
            rows
        ), self._extended(queries)
        # This makes the dot product of a query and a row equal (squared distance - squared radius) / 2.
        self._rows[:, :-2] *= -1
        self._rows[:, -2] = half_norms
        self.narrow(np.arange(len(radii)), radii)

    def narrow(self, query_indices: np.ndarray, radii: np.ndarray) -> None:
        """Update the squared radii of the given queries."""
        bounds = np.minimum(radii, 8 * self._LARGEST) * (1 + self._error) / 2
        self._seekers[query_indices, -1] = self._half_norms[query_indices] - bounds

    def passing(
        self, query_indices: np.ndarray, row_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted pairs that pass, as positions in ``query_indices`` and ``row_indices``."""
        rows_t = self._rows.take(row_indices, axis=0).T.copy()
        mask = np.empty((len(query_indices), len(row_indices)), bool)
        for batch in _iter_batch_slices(*mask.shape):
            excess = self._seekers.take(query_indices[batch], axis=0) @ rows_t
            np.less(excess, np.finfo(np.float32).tiny, out=mask[batch])
        # The mask is sparse, so pack it into bytes and scan eight entries at a time.
        packed_mask = np.packbits(mask)
        nonzero_bytes = np.flatnonzero(packed_mask != 0)
        bits = np.flatnonzero(np.unpackbits(packed_mask[nonzero_bytes]).view(bool))
        return np.divmod(8 * nonzero_bytes[bits >> 3] + (bits & 7), len(row_indices))

    def _extended(self, rows: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows with two columns of ones appended, and lower bounds on half their squared norms."""
        augmented = np.ones(
            (len(rows.dense), rows.dense.shape[1] + len(self._common) + 2), np.float32
        )
        half_norms = np.empty(len(augmented))
        for batch in _iter_batch_slices(*augmented.shape):
            matrix = rows.take(batch).matrix(self._common)
            norms = np.einsum("ij,ij->i", matrix, matrix)
            would_overflow = ~(norms < self._LARGEST)
            matrix[would_overflow], norms[would_overflow] = 0, -8 * self._LARGEST
            augmented[batch, :-2], half_norms[batch] = (
                matrix,
                norms * (1 - self._error) / 2,
            )
        return augmented, half_norms


class _CellIndex:
    """Indexes a block's rows by the centroids from ``_fit_cell_centroids``. Large clusters span several cells."""

    def __init__(self, rows: Vectors, points: np.ndarray, search: SearchConfig):
        self._rows = rows
        self._points = points
        self._search = search
        self._cells: list[tuple[int, np.ndarray]] = []
        if not len(points):
            return
        self._spans = np.array(
            [np.linalg.norm(points - point, axis=1) for point in points]
        )
        for centroid, indices in group_positions(
            _assign_to_centroids(rows.dense, points)
        ):
            self._cells += [
                (centroid, chunk)
                for chunk in np.array_split(
                    indices, max(len(indices) // search.cell_rows, 1)
                )
            ]

    def among_themselves(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and squared distances of up to k nearest neighbours per row, excluding the row itself."""
        rows, k = self._rows, self._search.k
        if not self._cells:
            return _find_k_nearest(rows, rows, k, is_same=True)
        nearest = np.full((len(rows.dense), k), -1)
        sq_dists = np.full((len(rows.dense), k), np.inf)
        home_cells = np.empty(len(rows.dense), np.int64)
        for cell_no, (_, indices) in enumerate(self._cells):
            cell_nearest, cell_sq_dists = _find_k_nearest(
                cell_rows := rows.take(indices), cell_rows, k, is_same=True
            )
            target = np.s_[indices, : cell_nearest.shape[1]]
            home_cells[indices], nearest[target], sq_dists[target] = (
                cell_no,
                indices[cell_nearest],
                cell_sq_dists,
            )
        self._improve(rows, nearest, sq_dists, home_cells)
        return nearest[:, : len(home_cells) - 1], sq_dists[:, : len(home_cells) - 1]

    def within(
        self, queries: Vectors, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find neighbours for queries from other blocks. Only entries below a query's squared radius are valid."""
        k = self._search.k
        if not self._cells:
            return _find_k_nearest(queries, self._rows, k)
        nearest = np.full((len(radii), k), -1)
        sq_dists = radii[:, None].repeat(k, axis=1)
        self._improve(queries, nearest, sq_dists, np.full(len(radii), -1))
        return nearest, sq_dists

    def _improve(
        self,
        queries: Vectors,
        nearest: np.ndarray,
        sq_dists: np.ndarray,
        home_cells: np.ndarray,
    ) -> None:
        """Update each query's neighbours in place with closer rows from the cells in range, skipping its home cell."""
        for batch in even_slices(len(home_cells), len(home_cells) // _QUERY_BATCH_SIZE):
            self._improve_part(
                queries.take(batch), nearest[batch], sq_dists[batch], home_cells[batch]
            )

    def _improve_part(
        self,
        queries: Vectors,
        nearest: np.ndarray,
        sq_dists: np.ndarray,
        home_cells: np.ndarray,
    ) -> None:
        k, radii = self._search.k, sq_dists.max(axis=1)
        in_range = self._in_reach(queries.dense, self._search.reach * radii**0.5)
        prefilter = _RadiusPrefilter(self._rows, queries, radii)
        for cell_no, (centroid, row_indices) in enumerate(self._cells):
            pending = np.flatnonzero(in_range[centroid])
            pending = pending[(home_cells[pending] != cell_no) & (radii[pending] > 0)]
            for start in range(0, len(pending), _REMOTE_QUERY_BATCH_SIZE):
                batch = pending[start : start + _REMOTE_QUERY_BATCH_SIZE]
                query_indices, candidates, candidate_sq_dists = self._candidates(
                    queries, prefilter, batch, row_indices
                )
                candidates = np.hstack(
                    [nearest.take(query_indices, axis=0), candidates]
                )
                candidate_sq_dists = np.hstack(
                    [sq_dists.take(query_indices, axis=0), candidate_sq_dists]
                )
                top_k = (
                    candidate_sq_dists.argsort(kind="stable")[:, :k]
                    + np.arange(len(query_indices))[:, None] * candidates.shape[1]
                )
                nearest[query_indices], sq_dists[query_indices] = candidates.take(
                    top_k
                ), candidate_sq_dists.take(top_k)
                radii[query_indices] = sq_dists[query_indices, -1]
                prefilter.narrow(query_indices, radii[query_indices])

    def _candidates(
        self,
        queries: Vectors,
        prefilter: _RadiusPrefilter,
        query_indices: np.ndarray,
        row_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the queries that have candidates in a cell, with the candidates' indices and squared distances.

        Queries with fewer candidates than the others are padded with infinite distances.
        """
        query_pos, row_pos = prefilter.passing(query_indices, row_indices)
        starts = np.flatnonzero(np.diff(query_pos, prepend=-1))
        query_indices = query_indices[query_pos[starts]]
        counts = np.diff(starts, append=len(query_pos))
        needs_full_scan = counts > _SMALL_CANDIDATE_COUNT
        counts[needs_full_scan] = 0
        shape = len(query_indices), counts.max(
            initial=self._search.k * needs_full_scan.any()
        )
        candidates = np.full(shape, -1)
        sq_dists = np.full(shape, np.inf)
        query_pos = np.arange(len(query_indices)).repeat(counts)
        ranks = np.arange(len(query_pos)) - (counts.cumsum() - counts)[query_pos]
        candidates[query_pos, ranks] = passed = row_indices[
            row_pos[starts[query_pos] + ranks]
        ]
        sq_dists[query_pos, ranks] = _squared_distances(
            queries.take(query_indices[query_pos]), self._rows.take(passed)
        )
        if needs_full_scan.any():
            scan_nearest, scan_sq_dists = _find_k_nearest(
                queries.take(query_indices[needs_full_scan]),
                self._rows.take(row_indices),
                self._search.k,
            )
            target = np.s_[needs_full_scan, : scan_nearest.shape[1]]
            candidates[target], sq_dists[target] = (
                row_indices[scan_nearest],
                scan_sq_dists,
            )
        return query_indices, candidates, sq_dists

    def _in_reach(self, dense: np.ndarray, max_distances: np.ndarray) -> np.ndarray:
        """Return a (centroid, row) mask of whether the bisector with the row's nearest centroid is within range."""
        in_range = np.empty((len(self._points), len(dense)), bool)
        centroid_dists = np.where(self._spans > 0, self._spans, np.inf)
        for batch in _iter_batch_slices(len(dense), len(self._points)):
            scores = _distance_scores(dense[batch], self._points)
            labels = scores.argmin(axis=1)
            scores -= scores[np.arange(len(labels)), labels, None]
            scores /= centroid_dists[labels]
            in_range[:, batch] = (scores < max_distances[batch, None]).T
        return in_range


def nearest_neighbours(
    shards: Shards, sizes: Mapping[int, int], search: SearchConfig = SearchConfig()
) -> Shards:
    """Find each row's k nearest neighbours within its group. Each output block is a list of ``BlockNeighbours``.

    Each input block is a function from a group number to its ``Examples``. ``sizes`` gives each group's row count,
    which must exceed k. The result does not depend on the size of the cluster.
    """
    centroids, n_blocks = {}, 0
    for group, (points, counts) in _fit_centroids(shards, sizes, search).items():
        first_blocks = np.append(
            0, np.maximum(counts // search.rows_per_block(sizes[group]), 1).cumsum()
        )
        centroids[group], n_blocks = _Centroids(
            points, first_blocks, n_blocks
        ), n_blocks + int(first_blocks[-1])
    n_shards = max(
        min(
            n_blocks, max(parallelism(shards.spark), sum(sizes.values()) // SHARD_ROWS)
        ),
        1,
    )

    def key_by_shard(records: Iterable[tuple]) -> Iterator[tuple[int, tuple]]:
        for record in records:
            group, block_no = record[0]
            yield (centroids[group].first_shard + block_no) % n_shards, record

    partitioned = shards.exchange(
        lambda get_examples: key_by_shard(
            _partition_into_blocks(centroids, get_examples)
        ),
        n_shards,
    )
    with_queries = partitioned.exchange(
        lambda records: key_by_shard(_search_local_blocks(centroids, search, records)),
        n_shards,
    )
    with_matches = with_queries.exchange(
        lambda records: key_by_shard(_process_remote_queries(search, records)), n_shards
    )
    return with_matches.map(
        lambda records: [
            _merge_neighbours(search.k, block, matches)
            for block, matches in _group_by_block(records)
        ]
    )


def _fit_centroids(
    shards: Shards, sizes: Mapping[int, int], search: SearchConfig
) -> dict[int, tuple[np.ndarray, ...]]:
    """Return each group's centroids and cluster sizes after a few k-means iterations seeded with random rows."""
    clusters = {group: (np.zeros((1, 1)), np.array([n])) for group, n in sizes.items()}
    n_blocks = {group: n // search.rows_per_block(n) for group, n in sizes.items()}
    n_centroids = {
        group: min(n, MAX_CENTROIDS) for group, n in n_blocks.items() if n >= 2
    }
    if not n_centroids:
        return clusters

    def sample_seeds(get_examples: ExampleProvider, group: int) -> np.ndarray:
        rows = get_examples(group)
        return rows.features.dense[rows.draws % sizes[group] < n_centroids[group]]

    def sum_clusters(
        points: Mapping[int, np.ndarray], get_examples: ExampleProvider, group: int
    ) -> np.ndarray:
        return _sum_by_centroid(get_examples(group).features.dense, points[group])

    seeds = shards.reduce_each(
        list(n_centroids), sample_seeds, lambda left, right: np.vstack([left, right])
    )
    points = {
        group: np.unique(np.pad(group_seeds, ((0, 1), (0, 0))), axis=0)
        for group, group_seeds in seeds.items()
    }
    for _ in range(_KMEANS_ITERATIONS + 1):
        for group, sums in shards.reduce_each(
            list(n_centroids), partial(sum_clusters, points), np.add
        ).items():
            is_nonempty = sums[:, 0] > 0
            clusters[group] = points[group][is_nonempty], sums[is_nonempty, 0].astype(
                np.int64
            )
            # Round to single precision to mask differences caused by Spark's summation order.
            points[group] = (
                (sums[is_nonempty, 1:] / sums[is_nonempty, :1])
                .astype(np.float32)
                .astype(float)
            )
    return clusters


def _fit_cell_centroids(rows: Examples, search: SearchConfig) -> np.ndarray:
    """Return a block's k-means centroids, or an empty array if it is small enough for brute-force search."""
    dense = rows.features.dense
    if (n_cells := len(dense) // search.cell_rows) <= _SMALL_CELL_COUNT:
        return dense[:0]
    points = np.unique(
        dense[np.argsort(rows.draws % 2**32, kind="stable")[:n_cells]], axis=0
    )
    for _ in range(_KMEANS_ITERATIONS):
        sums = _sum_by_centroid(dense, points)
        points = sums[sums[:, 0] > 0, 1:] / sums[sums[:, 0] > 0, :1]
    return points


def _iter_batch_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    step = max(_DISTANCE_BATCH_SIZE // n_columns, 16)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _distance_scores(dense: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return half the squared distance from each row to each point, minus a per-row constant."""
    products = dense @ points.T
    return np.subtract((points**2).sum(axis=1) / 2, products, out=products)


def _assign_to_centroids(dense: np.ndarray, points: np.ndarray) -> np.ndarray:
    labels = np.zeros(len(dense), np.int64)
    for batch in _iter_batch_slices(len(dense) if len(points) > 1 else 0, len(points)):
        labels[batch] = _distance_scores(dense[batch], points).argmin(axis=1)
    return labels


def _sum_by_centroid(dense: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return, for each centroid, the count of its assigned rows followed by their column sums."""
    labels = _assign_to_centroids(dense, points)
    return np.column_stack(
        [np.bincount(labels, column, len(points)) for column in (None, *dense.T)]
    )


def _partition_into_blocks(
    centroids: Mapping[int, _Centroids], get_examples: ExampleProvider
) -> Iterator[tuple[BlockKey, list[PackedArray]]]:
    for group, group_centroids in centroids.items():
        rows = get_examples(group)
        for block_no, indices in group_positions(group_centroids.blocks_of(rows)):
            yield (group, block_no), rows.take(indices).packed()


def _search_local_blocks(
    centroids: Mapping[int, _Centroids],
    search: SearchConfig,
    records: Iterable[tuple[BlockKey, list[PackedArray]]],
) -> Iterator[_LocalBlock | _RemoteQuery]:
    blocks = defaultdict(list)
    for key, rows in records:
        blocks[key].append(rows)
    for (group, block_no), parts in blocks.items():
        rows = Examples.stack([Examples.unpacked(part) for part in parts])
        rows = rows.take(np.argsort(rows.keys))
        points = _fit_cell_centroids(rows, search)
        index_dtype = np.min_scalar_type(-len(rows.keys))
        nearest, sq_dists = _CellIndex(rows.features, points, search).among_themselves()
        yield _LocalBlock(
            (group, block_no),
            rows.packed(),
            points,
            nearest.astype(index_dtype),
            sq_dists,
        )
        radii = (
            sq_dists.max(axis=1)
            if sq_dists.shape[1] == search.k
            else np.full(len(sq_dists), np.inf)
        )
        for target_block, indices in _find_candidate_blocks(
            centroids[group], block_no, rows.features.dense, search.reach * radii**0.5
        ):
            vectors = [pack(part) for part in rows.features.take(indices)]
            yield _RemoteQuery(
                (group, target_block),
                (group, block_no),
                indices.astype(index_dtype),
                vectors,
                radii[indices],
            )


def _find_candidate_blocks(
    centroids: _Centroids, block_no: int, dense: np.ndarray, max_distances: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each other block that this block's rows must query, with the indices of the querying rows."""
    home_centroid = np.searchsorted(centroids.first_blocks, block_no, "right") - 1
    queries_by_centroid = {home_centroid: np.flatnonzero(max_distances > 0)}
    if len(centroids.points) > 1:
        centroid_dists = np.linalg.norm(
            centroids.points - centroids.points[home_centroid], axis=1
        )
        pairs = []
        centroid_dists[home_centroid] = np.nan
        for batch in _iter_batch_slices(len(dense), len(centroid_dists)):
            scores = _distance_scores(dense[batch], centroids.points)
            plane_dists = (scores - scores[:, [home_centroid]]) / centroid_dists
            pairs.append(
                np.argwhere(plane_dists < max_distances[batch, None]) + [batch.start, 0]
            )
        indices, target_centroids = np.concatenate(pairs).T
        queries_by_centroid |= {
            centroid: indices[positions]
            for centroid, positions in group_positions(target_centroids)
        }
    for centroid, indices in queries_by_centroid.items():
        blocks = range(
            centroids.first_blocks[centroid], centroids.first_blocks[centroid + 1]
        )
        yield from (
            (target_block, indices)
            for target_block in blocks
            if target_block != block_no and len(indices)
        )


def _group_by_block(records: Iterable[tuple]) -> Iterator[tuple[_LocalBlock, list]]:
    """Pair each block in a shard with the remote queries or matches sent to it."""
    blocks, remote_records = [], defaultdict(list)
    for record in records:
        (
            blocks if isinstance(record, _LocalBlock) else remote_records[record.key]
        ).append(record)
    return ((block, remote_records[block.key]) for block in blocks)


def _process_remote_queries(
    search: SearchConfig, records: Iterable[_LocalBlock | _RemoteQuery]
) -> Iterator[_LocalBlock | _RemoteMatches]:
    for block, requests in _group_by_block(records):
        yield block
        if not requests:
            continue
        rows = Examples.unpacked(block.rows)
        cells = _CellIndex(rows.features, block.points, search)
        offsets = np.cumsum([0, *(len(request.radii) for request in requests[:-1])])
        for _, request_nos in group_positions(offsets // _QUERY_BATCH_SIZE):
            yield from _find_remote_matches(
                [requests[request_no] for request_no in request_nos], rows, cells
            )


def _find_remote_matches(
    requests: list[_RemoteQuery], rows: Examples, cells: _CellIndex
) -> Iterator[_RemoteMatches]:
    queries = Vectors.stack(
        [Vectors(*map(unpack, request.vectors)) for request in requests]
    )
    results = cells.within(
        queries, np.concatenate([request.radii for request in requests])
    )
    ends = np.cumsum([len(request.radii) for request in requests])
    for request, nearest, sq_dists in zip(
        requests, *(np.split(result, ends) for result in results)
    ):
        in_radius = np.nonzero(sq_dists < request.radii[:, None])
        distinct, inverse = np.unique(nearest[in_radius], return_inverse=True)
        if len(distinct):
            packed = rows.take(distinct).packed()
            yield _RemoteMatches(
                request.home,
                packed,
                request.places[in_radius[0]],
                inverse.astype(np.int32),
                sq_dists[in_radius],
            )


def _merge_neighbours(
    k: int, block: _LocalBlock, matches: list[_RemoteMatches]
) -> BlockNeighbours:
    parts = [Examples.unpacked(record.rows) for record in (block, *matches)]
    pool = Examples.stack(parts)
    ends = np.cumsum([len(part.keys) for part in parts])
    query_indices = np.concatenate(
        [
            np.arange(ends[0]).repeat(block.nearest.shape[1]),
            *(match.places for match in matches),
        ]
    )
    sq_dists = np.concatenate(
        [block.squares.ravel(), *(match.squares for match in matches)]
    )
    candidates = np.concatenate(
        [
            block.nearest.ravel(),
            *(end + match.found for end, match in zip(ends, matches)),
        ],
        dtype=int,
    )
    order = np.lexsort((pool.keys[candidates], sq_dists, query_indices))
    starts = np.searchsorted(query_indices[order], np.arange(ends[0]))
    return BlockNeighbours(
        block.key, parts[0], pool, candidates[order][starts[:, None] + np.arange(k)]
    )


def _find_k_nearest(
    queries: Vectors, candidates: Vectors, k: int, is_same: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of up to k nearest candidates per query, by brute force."""
    n_candidates = len(candidates.dense)
    nearest = np.empty((len(queries.dense), min(k, n_candidates - is_same)), np.int64)
    half_norms = (
        (candidates.dense**2).sum(axis=1) + (candidates.values**2).sum(axis=1)
    ) / 2
    for chunk, columns, matrix in queries.pieces():
        n_dense = queries.dense.shape[1]
        candidate_matrix = np.vstack(
            [-candidates.matrix(columns[n_dense:] - n_dense).T, half_norms]
        )
        matrix = np.column_stack([matrix, np.ones(len(matrix))])
        for batch in _iter_batch_slices(len(matrix), n_candidates):
            scores = matrix[batch] @ candidate_matrix
            query_pos = np.arange(len(scores))
            if is_same:
                scores[query_pos, chunk.start + batch.start + query_pos] = np.inf
            for nth_nearest in nearest[chunk][batch].T:
                nth_nearest[:] = scores.argmin(axis=1)
                scores[query_pos, nth_nearest] = np.inf
    query_pos = np.arange(len(nearest)).repeat(nearest.shape[1])
    return nearest, _squared_distances(
        queries.take(query_pos), candidates.take(nearest.ravel())
    ).reshape(nearest.shape)


def _squared_distances(left: Vectors, right: Vectors) -> np.ndarray:
    """Return row-wise squared distances, which are exactly 0 for equal rows."""
    # Transpose so that indicator slots come first, as NumPy is slow along short inner axes.
    left_positions, left_values, right_positions, right_values = (
        part.T.copy() for part in (*left[1:], *right[1:])
    )
    sparse_dot = (
        (left_positions[:, None] == right_positions)
        * left_values[:, None]
        * right_values
    ).sum(axis=(0, 1))
    sparse_sq_dists = (
        (left_values**2).sum(axis=0) + (right_values**2).sum(axis=0) - 2 * sparse_dot
    )
    return ((left.dense - right.dense) ** 2).sum(axis=1) + sparse_sq_dists
