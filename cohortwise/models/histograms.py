"""Executor-side gradient boosting: feature binning, margin updates and tree node histograms.

A tree is a list of splits. All rows start in leaf 0, and split k moves the right child of one leaf to leaf k + 1.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache, partial
from itertools import groupby
from typing import NamedTuple

import numpy as np

from cohortwise.models.examples import ExampleProvider, Vectors
from cohortwise.models.losses import Loss
from cohortwise.operators.shards import KeyedSums

INDICATOR_THRESHOLD = 0.5
# Margins are stored as float32 up to this many bits of precision.
_SINGLE_PRECISION = 16
# Below this row count, NumPy call overhead outweighs the computation itself.
_MANY_ROWS = 4096
_MAX_JOINT_BINS = 1 << 14
# Maximum number of joint bin index arrays cached and shared across the models of a fit.
_MAX_SHARED_JOINTS = 48


class HistogramLayout(NamedTuple):
    """Histogram cell layout: ``bins`` cells per dense feature, one per indicator, and one for "no indicator".

    Cells accumulate residuals and hessians in fixed point, as integer multiples of 2^-``precision``. These sums are
    exact, so equal gains tie exactly regardless of how the rows are sharded.
    """

    n_dense: int
    bins: int
    n_indicators: int
    precision: int

    @property
    def unit(self) -> float:
        return 2.0**-self.precision

    @property
    def first_indicator(self) -> int:
        return self.n_dense * self.bins

    @property
    def size(self) -> int:
        return self.first_indicator + self.n_indicators + 1

    def of(self, vectors: Vectors, cuts: np.ndarray) -> np.ndarray:
        """Bin the vectors into a feature-major matrix, with one line per dense feature and per used indicator slot."""
        binned = [
            np.searchsorted(feature_cuts, values)
            for feature_cuts, values in zip(cuts, vectors.dense.T)
        ]
        is_set = vectors.values > INDICATOR_THRESHOLD
        active = np.sort(np.where(is_set, vectors.positions, self.n_indicators)).T[
            : is_set.sum(axis=1).max(initial=0)
        ]
        return np.vstack([binned, active]).astype(
            np.min_scalar_type(max(self.bins, self.n_indicators)), order="C"
        )

    def of_line(self, line_no: int) -> range:
        """Return the histogram cells that a line's bin indices map to."""
        if line_no < self.n_dense:
            return range(line_no * self.bins, (line_no + 1) * self.bins)
        return range(self.first_indicator, self.size)

    def leaves(
        self, lines: np.ndarray, splits: Sequence[tuple[int, int]]
    ) -> np.ndarray:
        """Return each row's leaf index. A row goes right if its bin is above the split's, or its indicator is set."""
        bins = self.bins
        offset = self.first_indicator
        indicators = lines[self.n_dense :]
        right_masks = (
            (
                lines[cell // bins] > cell % bins
                if cell < offset
                else (indicators == cell - offset).any(0)
            )
            for _, cell in splits
        )
        return assign_leaf_indices(
            lines.shape[1], [leaf for leaf, _ in splits], right_masks
        )


def assign_leaf_indices(
    n_rows: int, split_leaves: Sequence[int], sides: Iterable[np.ndarray]
) -> np.ndarray:
    """Return each row's leaf index, given each split's parent leaf and its go-right mask over all rows."""
    leaves = np.zeros(n_rows, np.min_scalar_type(len(split_leaves)))
    for new_leaf, (leaf, goes_right) in enumerate(zip(split_leaves, sides), 1):
        goes_right &= leaves == leaf
        leaves += goes_right.view(np.uint8) * leaves.dtype.type(new_leaf - leaf)
    return leaves


# A tree's splits as (leaf, cell) pairs, and its leaf values.
BinnedTree = tuple[list[tuple[int, int]], list[float]]
# A model's rows in one shard: binned features, targets, 32-bit draws and margins. Models of a fit share all but margins.
ModelRows = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# A tree's dense feature subset, multiplier and bound. A row is sampled if (draw * multiplier) mod 2^32 <= bound.
SampleSpec = tuple[list[int], int, int]
# The sample spec of a tree being grown, its splits so far, and the leaves to build histograms for.
HistogramRequest = tuple[SampleSpec, list[tuple[int, int]], list[int]]


def binned_rows(
    cells: HistogramLayout,
    cuts: Mapping[int, np.ndarray],
    fits: Mapping[int, int],
    examples_of: ExampleProvider,
) -> dict[int, ModelRows]:
    """Return each model's binned rows with margins initialized to zero. ``fits`` maps each model to its fit."""
    shared = {}
    dtype = np.float32 if cells.precision <= _SINGLE_PRECISION else np.float64
    for fit in set(fits.values()):
        data = examples_of(fit)
        shared[fit] = (
            cells.of(data.features, cuts[fit]),
            data.targets.astype(dtype),
            (data.draws >> 32).astype(np.uint32),
        )
    return {
        model_idx: (*shared[fit], np.zeros_like(shared[fit][1]))
        for model_idx, fit in fits.items()
    }


def joined_by_fit(
    blocks: Sequence[Mapping[int, ModelRows]],
) -> Iterator[dict[int, ModelRows]]:
    """Concatenate the ``binned_rows`` of several shards, yielding one block per fit."""
    for _, (first, *others) in groupby(
        blocks[0], lambda model_idx: id(blocks[0][model_idx][0])
    ):
        *shared, margins = (
            np.concatenate(parts, axis=-1)
            for parts in zip(*(block[first] for block in blocks))
        )
        yield {model_idx: (*shared, margins) for model_idx in (first, *others)}


def add_trees(
    cells: HistogramLayout,
    trees: Mapping[int, Sequence[BinnedTree]],
    block: Mapping[int, ModelRows],
) -> dict[int, ModelRows]:
    """Add the trees' predictions to their models' margins, dropping models that are not in ``trees``."""
    updated = {}
    for model_idx in filter(trees.__contains__, block):
        lines, targets, draws, margins = block[model_idx]
        for splits, leaf_values in trees[model_idx]:
            margins = margins + _take_unchecked(
                np.array(leaf_values, margins.dtype), cells.leaves(lines, splits)
            )
        updated[model_idx] = lines, targets, draws, margins
    return updated


def node_histograms(
    cells: HistogramLayout,
    loss: Loss,
    with_counts: bool,
    n_shards: int,
    unapplied: Mapping[int, Sequence[BinnedTree]],
    requests: Mapping[int, HistogramRequest],
    block: Mapping[int, ModelRows],
) -> KeyedSums:
    """Yield residual sums, hessian sums and optionally row counts for each requested leaf and histogram cell.

    The result covers the requested models in this block and is keyed by the index of the first one.
    """
    block = add_trees(
        cells, {model_idx: unapplied[model_idx] for model_idx in requests}, block
    )
    scale, offset, builder = 1 / cells.unit, 0, None
    sums = np.zeros(
        (
            2 + with_counts,
            sum(len(requests[model_idx][-1]) for model_idx in block),
            cells.size,
        )
    )
    for model_idx, (lines, targets, draws, margins) in block.items():
        (features, multiplier, bound), splits, leaves = requests[model_idx]
        is_selected, nodes = draws * multiplier <= bound, cells.leaves(lines, splits)
        if splits:
            # Number the requested leaves from 1, so that 0 marks rows in any other leaf.
            node_type = np.min_scalar_type(len(leaves)).type
            nodes = sum(
                (nodes == leaf).view(np.uint8) * node_type(i)
                for i, leaf in enumerate(leaves, 1)
            )
            is_selected &= nodes > 0
            nodes -= 1
        rows = is_selected.nonzero()[0]
        residuals, hessians = loss.derivatives(
            _take_unchecked(margins, rows), _take_unchecked(targets, rows)
        )
        weights = [
            np.rint(scaled)
            for scaled in (residuals * scale, (hessians * scale).clip(1, np.inf))
        ]
        if len(rows) < _MANY_ROWS:
            fill = partial(_fill_histograms, cells, lines)
        else:
            builder = (
                builder
                if builder and builder.lines is lines
                else _JointHistogramBuilder(cells, lines)
            )
            fill = builder.count
        line_nos = [*range(cells.n_dense, len(lines)), *features]
        model_sums = sums[:, offset : offset + len(leaves)]
        fill(
            line_nos,
            rows,
            _take_unchecked(nodes, rows),
            weights + [None] * with_counts,
            model_sums,
        )
        offset += len(leaves)
    if block:
        fits_int32 = n_shards * max(sums.max(), -sums.min()) < 2**31
        yield next(iter(block)), sums.astype(
            np.int32 if fits_int32 else float, copy=False
        )


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in bounds. NumPy's "wrap" mode has the cheapest bounds check."""
    return values.take(indices, mode="wrap")


def _fill_histograms(
    cells: HistogramLayout,
    lines: np.ndarray,
    line_nos: list[int],
    rows: np.ndarray,
    nodes: np.ndarray,
    weights: Sequence[np.ndarray | None],
    sums: np.ndarray,
) -> None:
    """Fill ``sums`` with one histogram per weight array, aggregating the given rows and lines by node and cell."""
    cell_offsets = cells.bins * np.minimum(line_nos, cells.n_dense)[:, None]
    dtype = np.min_scalar_type(sums[0].size)
    indices = (
        lines.take(line_nos, 0).take(rows, 1)
        + cell_offsets.astype(dtype)
        + nodes.astype(dtype) * cells.size
    )
    tiled_weights = np.empty(indices.shape)
    indices = indices.astype(np.intp).ravel()
    for stat_sums, row_weights in zip(sums, weights):
        if row_weights is not None:
            tiled_weights[:] = row_weights
        histogram = np.bincount(
            indices,
            None if row_weights is None else tiled_weights.ravel(),
            stat_sums.size,
        )
        stat_sums[:] = histogram.reshape(stat_sums.shape)


class _JointHistogramBuilder:
    """Builds histograms for many rows of one fit by marginalizing joint histograms over small groups of lines.

    Models that list their lines in the same order reuse the cached joint bin indices.
    """

    def __init__(self, cells: HistogramLayout, lines: np.ndarray):
        self.lines = lines
        self._spans = [cells.of_line(line_no) for line_no in range(len(lines))]
        self._joint_cells = lru_cache(_MAX_SHARED_JOINTS)(
            partial(_joint_cells, lines, self._spans)
        )

    def count(
        self,
        line_nos: list[int],
        rows: np.ndarray,
        nodes: np.ndarray,
        weights: Sequence[np.ndarray | None],
        sums: np.ndarray,
    ) -> None:
        """Fill ``sums`` with the same result as ``_fill_histograms``."""
        n_stats, n_nodes, _ = sums.shape
        # Pack both weights into one complex number, with the row count in its low bits if the sums stay exact.
        count_scale = np.float64(2 ** len(rows).bit_length())
        can_pack_count = (
            n_stats == 3 and (weights[1].sum(dtype=float) + 1) * count_scale < 2**53
        )
        packed = np.empty(len(rows), complex)
        totals = np.zeros(sums.shape[1:], complex)
        packed.real, packed.imag = weights[0], (
            weights[1] + 1 / count_scale if can_pack_count else weights[1]
        )
        indices = np.empty(len(rows), np.intp)
        offsets = {}
        for group, n_cells in self._in_groups(
            line_nos, min(len(rows) // 3, _MAX_JOINT_BINS) // n_nodes
        ):
            bins = _take_unchecked(self._joint_cells(group), rows)
            spans = [self._spans[line_no] for line_no in group]
            if n_nodes > 1:
                if n_cells not in offsets:
                    offsets[n_cells] = (
                        nodes.astype(np.min_scalar_type(n_nodes * n_cells)) * n_cells
                    )
                bins = bins + offsets[n_cells]
            indices[:], joint_hist = bins, np.zeros(n_nodes * n_cells, complex)
            np.add.at(joint_hist, indices, packed)
            _add_marginal_histograms(joint_hist, spans, totals)
            if n_stats == 3 and not can_pack_count:
                _add_marginal_histograms(
                    np.bincount(indices, minlength=len(joint_hist)), spans, sums[2]
                )
        sums[0], sums[1] = totals.real, np.floor(totals.imag)
        if can_pack_count:
            sums[2] = (totals.imag - sums[1]) * count_scale

    def _in_groups(
        self, line_nos: list[int], max_cells: int
    ) -> Iterator[tuple[tuple[int, ...], int]]:
        """Yield groups of lines with their joint histogram size. Only a single-line group can exceed ``max_cells``."""
        group, n_cells = (), 1
        for line_no in line_nos:
            if group and n_cells * len(self._spans[line_no]) > max_cells:
                yield group, n_cells
                group, n_cells = (), 1
            group = (*group, line_no)
            n_cells = n_cells * len(self._spans[line_no])
        yield group, n_cells


def _joint_cells(
    lines: np.ndarray, spans: Sequence[range], joined: tuple[int, ...]
) -> np.ndarray:
    """Return each row's flat index into the joint histogram of the ``joined`` lines."""
    indices = lines[joined[0]].astype(np.promote_types(lines.dtype, np.uint16))
    for line_no in joined[1:]:
        indices *= len(spans[line_no])
        indices += lines[line_no]
    return indices


def _add_marginal_histograms(
    joint_hist: np.ndarray, spans: Sequence[range], totals: np.ndarray
) -> None:
    """Add each line's marginal histogram to its span of ``totals``, which is indexed by node and cell."""
    for span in spans[:-1]:
        joint_hist = joint_hist.reshape(len(totals), len(span), -1)
        totals[:, span.start : span.stop] += joint_hist.sum(axis=2)
        joint_hist = joint_hist.sum(axis=1)
    totals[:, spans[-1].start : spans[-1].stop] += joint_hist.reshape(len(totals), -1)
