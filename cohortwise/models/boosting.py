"""Second-order gradient boosting (Chen and Guestrin 2016) that trains many models in shared passes over the data.

All models grow their k-th tree together. For each tree level, one Spark job aggregates residuals and Hessians by
feature and bin for every node that any model requests. The number of jobs therefore depends on the largest model, not
on the number of folds and trials. Rows and margins stay on the executors; only histograms and splits are transferred.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, astuple, dataclass
from functools import cache, partial
from itertools import batched, islice
from operator import itemgetter

import numpy as np

from cohortwise.models.examples import ExampleSets, ExampleProvider, Vectors
from cohortwise.models.histograms import (
    INDICATOR_THRESHOLD,
    BinnedTree,
    HistogramLayout,
    SampleSpec,
    add_trees,
    binned_rows,
    joined_by_fit,
    assign_leaf_indices,
    node_histograms,
)
from cohortwise.models.losses import LOG_LOSS, SQUARED_ERROR, Loss
from cohortwise.models.settings import BoostedTrees, RandomForest
from cohortwise.models.tree_growth import TreeGrower
from cohortwise.models.trees import Node, TreeEnsemble
from cohortwise.operators.shard_statistics import equal_count_cuts
from cohortwise.operators.shards import (
    MAX_SHARD_ROWS,
    IterativeShards,
    PickledFunction,
    KeyedSums,
)

# Per-task memory budget for the histograms and margins of a group of models trained together.
GROUP_BYTES = 64 << 20
# Number of boosting rounds between progress reports for unfinished models.
REPORT_TREES = 20
# Completed trees are re-evaluated in each pass until the accumulated cost roughly equals that of rewriting the margins.
_REPLAYED_SPLITS = 4000
# A rewrite has a fixed cost, which is amortized in shards with more rows than this, plus a per-model cost.
_SMALL_SHARD_ROWS, _REWRITE_SHARE = 4096, 1 / 32
_MODELS_PER_LANE = 20


@dataclass(frozen=True, eq=False)
class GrownTrees:
    """A tree ensemble stored as flat arrays, for efficient storage and scoring of thousands of ensembles.

    Trees are stored consecutively, and ``n_splits`` holds the split count of each. A split divides an existing leaf on
    a feature and threshold, and rows above the threshold move to the next new leaf. ``values`` holds all leaf values.
    """

    n_splits: np.ndarray
    split_leaves: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    gains: np.ndarray
    values: np.ndarray

    def margins(self, vectors: Vectors) -> np.ndarray:
        return sum(
            self.values[leaf_slice].take(leaves)
            for leaf_slice, leaves in self._leaves(vectors)
        )

    def leaf_sizes(self, vectors: Vectors) -> np.ndarray:
        sizes = [
            np.bincount(leaves, minlength=leaf_slice.stop - leaf_slice.start)
            for leaf_slice, leaves in self._leaves(vectors)
        ]
        return np.concatenate(sizes)

    def nested(self, covers: Sequence[int]) -> TreeEnsemble:
        """Convert the trees to nested nodes, given the number of training rows in each leaf."""
        splits = zip(
            *(
                column.tolist()
                for column in (
                    self.split_leaves,
                    self.features,
                    self.thresholds,
                    self.gains,
                )
            )
        )
        leaves = (
            {"value": value, "cover": cover}
            for value, cover in zip(self.values.tolist(), covers, strict=True)
        )

        def build_next_tree(n_splits: int) -> Node:
            nodes = list(islice(leaves, n_splits + 1))
            for leaf, feature, threshold, gain in reversed(
                list(islice(splits, n_splits))
            ):
                left, right = nodes[leaf], nodes.pop()
                split = {"feature": feature, "threshold": threshold, "gain": gain}
                nodes[leaf] = split | {
                    "cover": left["cover"] + right["cover"],
                    "left": left,
                    "right": right,
                }
            return nodes[0]

        return TreeEnsemble(
            [build_next_tree(n_splits) for n_splits in self.n_splits.tolist()]
        )

    def _leaves(self, vectors: Vectors) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each tree's slice of ``values`` and the leaf index of every row within that tree."""
        get_column = cache(vectors.column)
        right_masks = (
            get_column(feature) > threshold
            for feature, threshold in zip(
                self.features.tolist(), self.thresholds.tolist()
            )
        )
        split_leaves = iter(self.split_leaves.tolist())
        start = 0
        for n_splits in self.n_splits.tolist():
            leaves = assign_leaf_indices(
                len(vectors.dense),
                list(islice(split_leaves, n_splits)),
                islice(right_masks, n_splits),
            )
            yield slice(start, start + n_splits + 1), leaves
            start += n_splits + 1


# Receives the partial ensembles of unfinished models, keyed by model index.
ProgressCallback = Callable[[dict[int, GrownTrees]], None]


def boost(
    sets: ExampleSets,
    models: Sequence[tuple[int, BoostedTrees]],
    loss: Loss = LOG_LOSS,
    slack: float = 1e-9,
    begun: Mapping[int, GrownTrees] | None = None,
    report: ProgressCallback | None = None,
) -> Iterator[tuple[int, GrownTrees]]:
    """Train each ``(fit_id, settings)`` model and yield its index and trees as it finishes. Margins start at 0.

    A model's trees are independent of the other models trained with it. Thresholds are a fit's nearest-rank quantiles
    plus ``slack``, a tolerance that keeps a value on the same side of a split if it is later rounded differently.

    ``begun`` maps model indices to warm-start trees, taken from a ``report`` callback or from a model with fewer trees
    but the same rows and settings. Resuming gives exactly the same result as uninterrupted training.
    """
    begun = begun or {}
    if any(
        len(trees.n_splits) >= models[model_idx][1].trees
        for model_idx, trees in begun.items()
    ):
        raise ValueError(
            "A model can only continue from fewer trees than it is to have."
        )
    by_resolution: dict[tuple[int, int], dict[int, tuple[int, BoostedTrees]]] = {}
    for model_idx, (fit_id, settings) in enumerate(models):
        by_resolution.setdefault((settings.bins, settings.precision), {})[model_idx] = (
            fit_id,
            settings,
        )
    for (bins, precision), compatible_models in by_resolution.items():
        fit_ids = sorted({fit_id for fit_id, _ in compatible_models.values()})
        cells = HistogramLayout(
            sets.n_dense,
            bins,
            max(sets.widths[fit_id] for fit_id in fit_ids) - sets.n_dense,
            precision,
        )
        quantiles = equal_count_cuts(
            sets.shards,
            lambda get_examples, fit_id: get_examples(fit_id).features.dense,
            fit_ids,
            bins,
        )
        bin_edges = {
            fit_id: fit_quantiles + slack for fit_id, fit_quantiles in quantiles.items()
        }
        for group in _groups(compatible_models, cells, sets.n_rows / sets.shards.count):
            yield from _boost_group(sets, cells, bin_edges, group, loss, begun, report)


def grow_forests(
    sets: ExampleSets,
    models: Sequence[tuple[int, RandomForest]],
    loss: Loss = SQUARED_ERROR,
) -> Iterator[tuple[int, GrownTrees]]:
    """Like ``boost``, but for random forests. The trees are independent, so they train together as one-tree models."""
    single_tree_models = [
        (
            fit_id,
            BoostedTrees(
                **asdict(forest) | {"trees": 1},
                learning_rate=1 / forest.trees,
                l2=0,
                seed=tree_idx
            ),
        )
        for fit_id, forest in models
        for tree_idx in range(forest.trees)
    ]
    tree_arrays = (
        astuple(tree)
        for _, tree in sorted(boost(sets, single_tree_models, loss), key=itemgetter(0))
    )
    for model_idx, (_, forest) in enumerate(models):
        yield model_idx, GrownTrees(
            *map(np.concatenate, zip(*islice(tree_arrays, forest.trees)))
        )


def with_covers(sets: ExampleSets, fit_id: int, trees: GrownTrees) -> TreeEnsemble:
    """Return the ensemble with each node's cover (the fit's row count in that node), which explanations require."""

    def count_leaf_rows(get_examples: ExampleProvider) -> KeyedSums:
        yield (), trees.leaf_sizes(get_examples(fit_id).features)

    return trees.nested(sets.shards.sum(count_leaf_rows)[()].tolist())


def _groups(
    models: Mapping[int, tuple[int, BoostedTrees]],
    cells: HistogramLayout,
    rows_per_shard: float,
) -> Iterator[dict[int, tuple[int, BoostedTrees]]]:
    """Group models within the memory budget, ordered by tree count so that few passes train only one or two models."""
    group, group_bytes = {}, 0.0
    for model_idx, (fit_id, settings) in sorted(
        models.items(), key=lambda item: item[1][1].trees
    ):
        max_requested_nodes = max(
            min(2 ** (settings.depth - 2), (settings.leaves or math.inf) / 2), 1
        )
        model_bytes = 8 * (3 * max_requested_nodes * cells.size + rows_per_shard)
        if group and group_bytes + model_bytes > GROUP_BYTES:
            yield group
            group, group_bytes = {}, 0.0
        group[model_idx], group_bytes = (fit_id, settings), group_bytes + model_bytes
    yield group


def _boost_group(
    sets: ExampleSets,
    cells: HistogramLayout,
    bin_edges: Mapping[int, np.ndarray],
    models: Mapping[int, tuple[int, BoostedTrees]],
    loss: Loss,
    begun: Mapping[int, GrownTrees],
    report: ProgressCallback | None,
) -> Iterator[tuple[int, GrownTrees]]:
    fit_ids = dict(
        sorted(
            ((model_idx, fit_id) for model_idx, (fit_id, _) in models.items()),
            key=itemgetter(1),
        )
    )
    active = {model_idx: models[model_idx][1] for model_idx in fit_ids}
    # With fewer shards than cores, run several tasks (lanes) per shard, each handling a subset of the models.
    n_lanes = max(
        min(sets.shards.n_cores // sets.shards.count, len(fit_ids) // _MODELS_PER_LANE),
        1,
    )
    lanes = [
        partial(binned_rows, cells, bin_edges, dict(batch))
        for batch in batched(fit_ids.items(), -(-len(fit_ids) // n_lanes))
    ]
    with_counts = any(settings.min_leaf_rows > 1 for settings in active.values())
    build_histograms = PickledFunction(
        node_histograms, cells, loss, with_counts, sets.shards.count
    )
    apply_trees = PickledFunction(add_trees, cells)
    ensembles: dict[int, list[tuple[np.ndarray, ...]]] = {
        model_idx: [] for model_idx in active
    }
    ensembles |= {
        idx: _thresholds_to_bins(begun[idx], cells, bin_edges[fit_ids[idx]])
        for idx in active
        if idx in begun
    }
    pending_trees: dict[int, list[BinnedTree]] = {
        model_idx: [(splits.tolist(), values.tolist()) for splits, _, values in trees]
        for model_idx, trees in ensembles.items()
    }
    n_pending_leaves = sum(
        len(values) for trees in pending_trees.values() for _, values in trees
    )
    replay_cost = 0
    max_depth = max(settings.depth for settings in active.values())
    fixed_cost_ratio = _SMALL_SHARD_ROWS * sets.shards.count / max(sets.n_rows, 1)
    max_replay_cost = _REPLAYED_SPLITS * min(
        fixed_cost_ratio + _REWRITE_SHARE * len(active), 1
    )
    # Sums are exact, so a task can coalesce its small shards and work with fewer, larger tables.
    coalesce_factor = (
        MAX_SHARD_ROWS * sets.shards.count // max(sets.n_rows, 1)
        if len(lanes) == 1
        else 1
    )

    with IterativeShards(
        sets.shards.map_each(lanes).packed().regrouped(coalesce_factor, joined_by_fit)
    ) as binned_shards:
        for step in range(
            1,
            max(
                settings.trees - len(ensembles[idx]) for idx, settings in active.items()
            )
            + 1,
        ):
            if replay_cost + n_pending_leaves * max_depth > max_replay_cost:
                binned_shards.update(apply_trees.given(pending_trees))
                pending_trees, n_pending_leaves, replay_cost = (
                    {model_idx: [] for model_idx in active},
                    0,
                    0,
                )
            samples, cell_masks = _draw_samples(
                cells,
                active,
                {idx: len(trees) for idx, trees in ensembles.items()},
                sets.seed,
            )
            grower = TreeGrower(cells, active, cell_masks)
            while grower.wanted:
                requests = {
                    idx: (samples[idx], grower.splits[idx], nodes)
                    for idx, nodes in grower.wanted.items()
                }
                n_bytes = (
                    8
                    * (2 + with_counts)
                    * cells.size
                    * sum(map(len, grower.wanted.values()))
                )
                lane_histograms = binned_shards.current.sum(
                    build_histograms.given(pending_trees, requests), n_bytes=n_bytes
                )
                grower.advance(
                    np.concatenate(
                        [
                            lane_histograms[idx]
                            for idx in requests
                            if idx in lane_histograms
                        ],
                        axis=1,
                        dtype=float,
                    )
                )
                replay_cost += n_pending_leaves

            for model_idx, settings in list(active.items()):
                splits, values, gains = grower.tree(model_idx)
                ensembles[model_idx].append(
                    (
                        np.array(splits, np.int32).reshape(-1, 2),
                        np.array(gains),
                        np.array(values),
                    )
                )
                pending_trees[model_idx].append((splits, values))
                n_pending_leaves += len(values)
                if len(ensembles[model_idx]) == settings.trees:
                    del active[model_idx], pending_trees[model_idx]
                    yield model_idx, _bins_to_thresholds(
                        ensembles.pop(model_idx), cells, bin_edges[fit_ids[model_idx]]
                    )
            if report and ensembles and step % REPORT_TREES == 0:
                report(
                    {
                        idx: _bins_to_thresholds(trees, cells, bin_edges[fit_ids[idx]])
                        for idx, trees in ensembles.items()
                    }
                )


def _draw_samples(
    cells: HistogramLayout,
    models: Mapping[int, BoostedTrees],
    tree_nos: Mapping[int, int],
    seed: int,
) -> tuple[dict[int, SampleSpec], dict[int, np.ndarray]]:
    """Return each model's row and column sample for one tree, and its mask of usable histogram cells.

    Numeric and indicator features are sampled separately, so that many rare categories cannot crowd out the numeric
    features. Numeric features are listed in draw order, so the lists of models with the same seed share a prefix.
    """

    @cache
    def draw_random_values(
        tree_idx: int, model_seed: int
    ) -> tuple[int, np.ndarray, np.ndarray]:
        rng = np.random.default_rng((seed, tree_idx, model_seed))
        multiplier = int(rng.integers(2**32)) | 1
        dense_draws = rng.permutation(cells.n_dense) / cells.n_dense
        return (
            multiplier,
            dense_draws,
            np.r_[dense_draws.repeat(cells.bins), rng.random(cells.n_indicators), 1],
        )

    samples, cell_masks = {}, {}
    for model_idx, settings in models.items():
        multiplier, dense_draws, cell_draws = draw_random_values(
            tree_nos[model_idx], settings.seed
        )
        dense_features = dense_draws.argsort()[
            : np.count_nonzero(dense_draws < settings.column_share)
        ].tolist()
        samples[model_idx] = (
            dense_features,
            multiplier,
            math.ceil(settings.row_share * 2**32) - 1,
        )
        cell_masks[model_idx] = cell_draws < settings.column_share
    return samples, cell_masks


def _bins_to_thresholds(
    trees: Sequence[tuple[np.ndarray, ...]],
    cells: HistogramLayout,
    bin_edges: np.ndarray,
) -> GrownTrees:
    splits, gains, values = map(np.concatenate, zip(*trees))
    split_leaves, split_cells = splits.T
    features = np.append(
        np.arange(cells.n_dense).repeat(cells.bins),
        cells.n_dense + np.arange(cells.n_indicators),
    )
    thresholds = np.append(
        np.pad(bin_edges, ((0, 0), (0, 1))),
        np.full(cells.n_indicators, INDICATOR_THRESHOLD),
    )
    n_splits = np.array([len(tree_splits) for tree_splits, _, _ in trees])
    return GrownTrees(
        n_splits,
        split_leaves,
        features[split_cells],
        thresholds[split_cells],
        gains,
        values,
    )


def _thresholds_to_bins(
    trees: GrownTrees, cells: HistogramLayout, bin_edges: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Invert ``_bins_to_thresholds``. Duplicate bin edges map to the first one, since no rows fall between them."""

    def find_cell_index(feature: int, threshold: float) -> int:
        if feature >= cells.n_dense:
            return cells.first_indicator + feature - cells.n_dense
        return feature * cells.bins + np.searchsorted(bin_edges[feature], threshold)

    split_cells = np.fromiter(
        map(find_cell_index, trees.features, trees.thresholds), np.int32
    )
    splits = np.column_stack([trees.split_leaves, split_cells])
    tree_ends = trees.n_splits.cumsum()[:-1]
    values = np.split(trees.values, (trees.n_splits + 1).cumsum()[:-1])
    return list(
        zip(np.split(splits, tree_ends), np.split(trees.gains, tree_ends), values)
    )
