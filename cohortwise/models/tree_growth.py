"""Histogram-based split finding that grows multiple trees together, one level at a time.

Only the smaller child of each split is aggregated; its sibling's histogram is derived by subtraction from the parent's.
With a leaf limit, the result matches best-first (leaf-wise) growth, but takes one pass per level rather than per leaf:
every split that would be selected from the current candidates is expanded at once. This is safe because later
candidates can displace a selected split, but can never cause a rejected split to be selected.
"""

import heapq
import math
from collections.abc import Iterator, Mapping
from itertools import count, islice

import numpy as np

from cohortwise.models.histograms import HistogramLayout
from cohortwise.models.settings import BoostedTrees

# Gains below this fraction of the parent node's score are treated as rounding error.
_MIN_SPLIT_GAIN = 1e-12
_CELLS_PER_SEARCH = 1 << 15


class _Node:
    """A tree node. ``children`` is set once a positive-gain split is found. ``sums`` and ``gain`` use histogram units."""

    __slots__ = ("sums", "depth", "leaf", "place", "gain", "cell", "children")

    def __init__(self, sums: list[float], depth: int):
        self.sums = sums
        self.depth = depth
        self.leaf = 0
        self.children = ()


class TreeGrower:
    """Grows one tree per model. Call ``advance`` with the histograms of the leaves in ``wanted`` until it is empty.

    ``splits`` holds the splits that define those leaves. ``split_masks`` marks the cells each model may split on.
    """

    def __init__(
        self,
        cells: HistogramLayout,
        settings: Mapping[int, BoostedTrees],
        split_masks: Mapping[int, np.ndarray],
    ):
        self.splits: dict[int, list[tuple[int, int]]] = {
            model_no: [] for model_no in settings
        }
        self.wanted: dict[int, list[int]] = {model_no: [0] for model_no in settings}
        self._cells = cells
        self._settings = settings
        self._depth = 0
        self._roots = {model_no: _Node([], 0) for model_no in settings}
        self._lines = {model_no: row_idx for row_idx, model_no in enumerate(settings)}
        self._usable = np.array([split_masks[model_no] for model_no in settings])
        constraints = [
            (params.l1, params.l2, params.min_child_weight, params.min_leaf_rows)
            for params in settings.values()
        ]
        self._limits = np.maximum(
            np.divide(constraints, [cells.unit] * 3 + [1]), [0, 0, 1, 1]
        ).T[..., None]
        # The previous level's histograms, and (model, parent, smaller child, larger child) for each node expanded there.
        self._level = np.empty(0)
        self._opened: list[tuple[int, _Node, _Node, _Node]] = []

    def advance(self, histograms: np.ndarray) -> None:
        if self._depth:
            model_nos, parents, smaller, larger = zip(*self._opened)
            siblings = self._level.take([parent.place for parent in parents], axis=1)
            self._level = np.concatenate(
                [histograms, np.subtract(siblings, histograms, out=siblings)], axis=1
            )
            self._find_splits(model_nos * 2, smaller + larger)
        else:
            self._level = histograms
            for row_idx, (root, start) in enumerate(
                zip(self._roots.values(), self._usable.argmax(axis=1))
            ):
                root.sums = (
                    histograms[:, row_idx, start : start + self._cells.bins]
                    .sum(axis=1)
                    .tolist()
                )
            self._find_splits(tuple(self._roots), tuple(self._roots.values()))
        active_models, self.wanted, self._opened = self.wanted, {}, []
        for model_no in active_models:
            if self._depth + 1 < self._settings[model_no].depth:
                self._open_splits(model_no)
        self._depth += 1

    def tree(
        self, model_no: int
    ) -> tuple[list[tuple[int, int]], list[float], list[float]]:
        """Return the splits, leaf values and split gains of a fully grown tree."""
        settings = self._settings[model_no]
        root = self._roots[model_no]
        splits, gains, leaves = [], [], [root]
        for node in self._best_first(model_no):
            leaves[node.leaf], right = _split_node(node, splits)
            leaves.append(right)
            gains.append(node.gain * self._cells.unit)
        l1 = settings.l1 / self._cells.unit
        l2 = settings.l2 / self._cells.unit
        steps = (
            math.copysign(max(abs(g) - l1, 0), g) / (h + l2 or 1)
            for g, h, *_ in (leaf.sums for leaf in leaves)
        )
        return splits, [settings.learning_rate * step for step in steps], gains

    def _find_splits(
        self, model_nos: tuple[int, ...], nodes: tuple[_Node, ...]
    ) -> None:
        row_indices = [self._lines[model_no] for model_no in model_nos]
        totals = np.array([node.sums for node in nodes]).T
        chunk_size = max(_CELLS_PER_SEARCH // self._cells.size, 1)
        for start in range(0, len(nodes), chunk_size):
            chunk = slice(start, start + chunk_size)
            constraints = self._limits[:, row_indices[chunk]]
            split_masks = self._usable[row_indices[chunk]]
            best_splits = _find_best_splits(
                self._cells,
                self._level[:, chunk],
                totals[:, chunk, None],
                constraints,
                split_masks,
            )
            for node_idx, (gain, cell, left, right) in enumerate(
                zip(*best_splits), start
            ):
                if gain > 0:
                    node = nodes[node_idx]
                    node.place, node.gain, node.cell = node_idx, gain, cell
                    node.children = _Node(left, node.depth + 1), _Node(
                        right, node.depth + 1
                    )

    def _open_splits(self, model_no: int) -> None:
        for node in self._best_first(model_no, but_last=True):
            if node.depth == self._depth:
                left, right = _split_node(node, self.splits[model_no])
                smaller, larger = (
                    (left, right) if left.sums[-1] <= right.sums[-1] else (right, left)
                )
                self.wanted.setdefault(model_no, []).append(smaller.leaf)
                self._opened.append((model_no, node, smaller, larger))

    def _best_first(self, model_no: int, but_last: bool = False) -> Iterator[_Node]:
        """Return candidate splits in best-first order, up to the leaf limit.

        ``but_last`` omits the split that reaches the limit, since its children can never be split.
        """
        max_leaves = self._settings[model_no].leaves
        return islice(
            _iter_splits_by_gain(self._roots[model_no]),
            max_leaves and max(max_leaves - 1 - but_last, 0),
        )


def _iter_splits_by_gain(root: _Node) -> Iterator[_Node]:
    """Yield split nodes best-first by gain, with parents before children. Ties are broken by insertion order."""
    heap = [(0.0, 0, root)] if root.children else []
    counter = count(1)
    while heap:
        node = heapq.heappop(heap)[2]
        yield node
        for child in node.children:
            if child.children:
                heapq.heappush(heap, (-child.gain, next(counter), child))


def _split_node(node: _Node, splits: list[tuple[int, int]]) -> tuple[_Node, _Node]:
    """Append the node's split to ``splits``, assign leaf indices to its children and return them."""
    splits.append((node.leaf, node.cell))
    left, right = node.children
    left.leaf, right.leaf = node.leaf, len(splits)
    return left, right


def _find_best_splits(
    cells: HistogramLayout,
    histograms: np.ndarray,
    totals: np.ndarray,
    constraints: np.ndarray,
    split_masks: np.ndarray,
) -> tuple[list, ...]:
    """Return each node's best gain (0 if no split is valid), the first cell achieving it, and both children's sums."""
    l1, l2, min_child_weight, min_leaf_rows = constraints

    def compute_score(sums: np.ndarray) -> np.ndarray:
        score = np.abs(sums[0]) - l1
        score *= score.clip(0, np.inf)
        score /= sums[1] + np.maximum(l2, np.finfo(float).tiny)
        return score

    # One side of a split is the cumulative sum of a numeric feature's bins, or the single cell of an indicator.
    numeric_bins = histograms[..., : cells.first_indicator].reshape(
        *histograms.shape[:2], cells.n_dense, cells.bins
    )
    cumulative = numeric_bins.cumsum(axis=-1).reshape(*histograms.shape[:2], -1)
    side = np.concatenate(
        [cumulative, histograms[..., cells.first_indicator :]], axis=-1
    )
    complement = totals - side
    is_valid = split_masks & (np.minimum(side[1], complement[1]) >= min_child_weight)
    if len(histograms) == 3:
        is_valid &= np.minimum(side[2], complement[2]) >= min_leaf_rows
    with np.errstate(all="ignore"):
        scores = np.where(is_valid, compute_score(side) + compute_score(complement), 0)
        parent_scores = compute_score(totals)[:, 0]
    nodes = np.arange(len(scores))
    best_cells = scores.argmax(axis=1)
    gains = scores[nodes, best_cells] - parent_scores
    child_sums = np.stack(
        [side[:, nodes, best_cells], complement[:, nodes, best_cells]]
    )
    left, right = np.where(
        best_cells < cells.first_indicator, child_sums, child_sums[::-1]
    )
    return (
        (gains * (gains > _MIN_SPLIT_GAIN * parent_scores)).tolist(),
        best_cells.tolist(),
        left.T.tolist(),
        right.T.tolist(),
    )
