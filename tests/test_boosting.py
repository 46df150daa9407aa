"""Tests for boosted trees against a brute-force split search on the raw rows. Data not from a study is synthetic."""

import json
import tracemalloc
from dataclasses import astuple, replace

import numpy as np
import pytest

from cohortwise.models import boosting, histograms
from cohortwise.models.boosting import boost, grow_forests, with_covers
from cohortwise.models.histograms import HistogramLayout
from cohortwise.models.losses import LOG_LOSS
from cohortwise.models.settings import BoostedTrees, LeafLimitedTrees, RandomForest
from cohortwise.operators import shards
from tests import brute_force
from tests.support import count_jobs, to_dense_matrix, make_example_sets, make_examples

NO_SUBSAMPLING = {"row_share": 1, "column_share": 1, "precision": 34}
FIT_EXAMPLES = [make_examples(1500), make_examples(900, n_levels=3, seed=1)]


@pytest.fixture(scope="module")
def sets(spark):
    return make_example_sets(spark, FIT_EXAMPLES)


def train_trees(sets, models):
    return [
        trees for _, trees in sorted(boost(sets, models), key=lambda result: result[0])
    ]


def assert_equal_trees(actual, expected):
    for actual_trees, expected_trees in zip(actual, expected, strict=True):
        np.testing.assert_equal(astuple(actual_trees), astuple(expected_trees))


def nearest_rank_thresholds(values, bins):
    return [
        np.unique(np.sort(column)[-(-len(values) * np.arange(1, bins) // bins) - 1])
        for column in values.T
    ]


def assert_best_first(trees, values, labels, thresholds, settings):
    """Replay each tree and assert that every split has the highest gain among the valid splits of all leaves."""

    def soft_threshold(mask):
        return np.sign(residuals @ mask) * np.maximum(
            abs(residuals @ mask) - settings.l1, 0
        )

    def score(mask):
        return soft_threshold(mask) ** 2 / (hessians @ mask + settings.l2)

    def is_valid_child(mask):
        return (hessians @ mask >= settings.min_child_weight) & (
            mask.sum(axis=0) >= settings.min_leaf_rows
        )

    def split_gains(mask, left_masks):
        left = mask[:, None] & left_masks
        right = mask[:, None] & ~left_masks
        return np.where(
            is_valid_child(left) & is_valid_child(right),
            score(left) + score(right) - score(mask),
            0,
        )

    def make_leaf(node, mask, depth):
        assert node["cover"] == mask.sum()
        return (
            split_gains(mask, candidate_splits).max() * (depth < settings.depth),
            node,
            mask,
            depth,
        )

    candidate_splits = np.hstack(
        [column[:, None] <= cuts for column, cuts in zip(values.T, thresholds)]
    )
    log_odds = np.zeros(len(values))
    for tree in trees:
        p = brute_force.sigmoid(log_odds)
        residuals, hessians = labels - p, p * (1 - p)
        leaves = [make_leaf(tree, np.ones(len(values), bool), 0)]
        while len(leaves) != settings.leaves and leaves[-1][0] > 1e-9:
            best_gain, node, mask, depth = leaves.pop()
            is_left = values[:, node["feature"]] <= node["threshold"]
            assert (
                node["gain"]
                == pytest.approx(best_gain, 1e-7, 1e-7)
                == split_gains(mask, is_left[:, None])[0]
            )
            leaves += [
                make_leaf(node["left"], mask & is_left, depth + 1),
                make_leaf(node["right"], mask & ~is_left, depth + 1),
            ]
            leaves.sort(key=lambda leaf: (round(leaf[0], 9), "feature" in leaf[1]))
        for _, node, mask, _ in leaves:
            expected = (
                settings.learning_rate
                * soft_threshold(mask)
                / (hessians @ mask + settings.l2)
            )
            assert node["value"] == pytest.approx(expected, abs=1e-8)
            log_odds[mask] += node["value"]
    return log_odds


def test_splits_match_brute_force_search(sets):
    models = [
        (
            0,
            BoostedTrees(
                trees=6,
                depth=5,
                learning_rate=0.3,
                min_child_weight=9,
                l1=3.5,
                l2=0.05,
                **NO_SUBSAMPLING,
            ),
        ),
        (1, BoostedTrees(trees=3, depth=1, l2=10, bins=8, **NO_SUBSAMPLING)),
        (0, LeafLimitedTrees(trees=4, leaves=20, min_leaf_rows=27, **NO_SUBSAMPLING)),
        (
            1,
            LeafLimitedTrees(
                trees=4, depth=4, leaves=9, min_leaf_rows=5, l1=0.5, **NO_SUBSAMPLING
            ),
        ),
        (1, BoostedTrees(trees=2, l1=10_000, **NO_SUBSAMPLING)),
    ]
    for (fit, settings), trees in zip(models, train_trees(sets, models)):
        values = to_dense_matrix(FIT_EXAMPLES[fit])
        ensemble = with_covers(sets, fit, trees)
        thresholds = [
            *nearest_rank_thresholds(FIT_EXAMPLES[fit].features.dense, settings.bins),
            *[[0.5]] * 5,
        ]
        log_odds = assert_best_first(
            ensemble.trees, values, FIT_EXAMPLES[fit].targets, thresholds, settings
        )
        assert len(ensemble.trees) == settings.trees
        np.testing.assert_allclose(
            [ensemble.log_odds(values), trees.margins(FIT_EXAMPLES[fit].features)],
            [log_odds] * 2,
        )


def test_leaf_limit_determines_tree_size(sets):
    limits = [15, 16, 31, 300]
    models = [
        (0, LeafLimitedTrees(1, 30, limit, min_leaf_rows=1, l2=0, **NO_SUBSAMPLING))
        for limit in limits
    ]
    assert [len(trees.values) for trees in train_trees(sets, models)] == limits


def test_trees_respect_row_and_column_subsampling(sets):
    stump = BoostedTrees(trees=1, depth=1, row_share=1, column_share=1)
    unsampled, row_sampled, column_sampled = train_trees(
        sets, [(0, stump), (0, replace(stump, row_share=0.5)), (0, BoostedTrees(6, 4))]
    )
    assert 0.35 < row_sampled.gains[0] / unsampled.gains[0] < 0.65
    used_features = [
        frozenset(features[features < 4])
        for features in np.split(
            column_sampled.features, column_sampled.n_splits.cumsum()[:-1]
        )
    ]
    assert max(map(len, used_features)) == 2 and len(set(used_features)) > 1


def test_binned_values_use_one_byte_with_many_dense_features():
    vectors = make_examples(100, n_dense=19).features
    cuts = np.tile(np.linspace(-2, 2, 31), (19, 1))
    assert HistogramLayout(19, 32, 5, 16).of(vectors, cuts).nbytes == 100 * 20


@pytest.mark.parametrize(("bins", "n_levels"), [(16, 5), (100, 5), (8, 300)])
def test_large_shard_histograms_match_without_copying_weights_per_feature(
    bins, n_levels, monkeypatch
):
    examples = make_examples(40_000, 17, n_levels)
    layout = HistogramLayout(17, bins, n_levels, 34)
    cuts = {0: np.tile(np.linspace(-2, 2, bins - 1), (17, 1))}
    block = histograms.binned_rows(layout, cuts, {0: 0, 1: 0}, lambda _: examples)
    splits = [(0, bins // 2), (1, layout.first_indicator + 1), (0, 3 * bins + 2)]
    sample = (range(17), 1, 2**32 - 1)
    requests = {0: (sample, [], [0]), 1: (sample, splits, [3, 1])}
    pending_trees = dict.fromkeys(requests, [(splits, [0.1, -0.2, 0.3, 0.4])])
    tracemalloc.start()
    actual = dict(
        histograms.node_histograms(
            layout, LOG_LOSS, True, 1, pending_trees, requests, block
        )
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 * examples.features.dense.nbytes
    monkeypatch.setattr(histograms, "_MANY_ROWS", 10**9)
    expected = dict(
        histograms.node_histograms(
            layout, LOG_LOSS, True, 1, pending_trees, requests, block
        )
    )
    np.testing.assert_equal(actual, expected)


@pytest.mark.parametrize("with_counts", [False, True])
@pytest.mark.parametrize(("bins", "n_levels"), [(16, 5), (32, 300)])
def test_large_shard_aggregates_all_weights_jointly_and_exactly(
    bins, n_levels, with_counts, monkeypatch
):
    examples = make_examples(40_000, 6, n_levels)
    layout = HistogramLayout(6, bins, n_levels, 16)
    cuts = {0: np.tile(np.linspace(-2, 2, bins - 1), (6, 1))}
    block = histograms.binned_rows(layout, cuts, {0: 0, 1: 0}, lambda _: examples)
    splits = [(0, bins // 2), (1, layout.first_indicator + 1), (0, 3 * bins + 9)]
    sample = ([0, 2, 3, 5], 7, 3 << 30)
    requests = {0: (sample, [], [0]), 1: (sample, splits, [3, 0, 1])}
    pending_trees = {0: [], 1: [(splits, [0.1, -0.2, 3.0, -40.0])]}
    with monkeypatch.context() as patch:
        patch.setattr(
            np,
            "bincount",
            lambda *_, **__: pytest.fail("A weight was counted on its own."),
        )
        actual = dict(
            histograms.node_histograms(
                layout, LOG_LOSS, with_counts, 1, pending_trees, requests, block
            )
        )
    monkeypatch.setattr(histograms, "_MANY_ROWS", 10**9)
    expected = dict(
        histograms.node_histograms(
            layout, LOG_LOSS, with_counts, 1, pending_trees, requests, block
        )
    )
    np.testing.assert_equal(actual, expected)


def test_job_count_is_independent_of_model_count(spark, sets):
    models = [
        (0, BoostedTrees(trees=3, learning_rate=rate))
        for rate in np.linspace(0.05, 0.3, 100)
    ]
    assert (
        count_jobs(spark, lambda: train_trees(sets, models))
        == count_jobs(spark, lambda: train_trees(sets, models[:1]))
        > 9
    )


def test_trees_are_independent_of_other_models_and_sharding(spark, sets, monkeypatch):
    models = [(0, BoostedTrees(trees=4)), (1, LeafLimitedTrees(trees=3))]
    expected = [trees for model in models for trees in train_trees(sets, [model])]
    other_models = [
        (seed % 2, BoostedTrees(trees=1 + seed % 5, seed=seed)) for seed in range(60)
    ]
    assert_equal_trees(
        train_trees(
            make_example_sets(spark, FIT_EXAMPLES, n_shards=2), [*other_models, *models]
        )[-2:],
        expected,
    )
    monkeypatch.setattr(boosting, "GROUP_BYTES", 1)
    monkeypatch.setattr(shards, "FAN_IN", 2)
    assert_equal_trees(
        train_trees(
            make_example_sets(spark, FIT_EXAMPLES, n_shards=5),
            [*other_models[:1], models[0]],
        )[1:],
        expected[:1],
    )


def test_coalescing_shards_into_fewer_tasks_preserves_trees(spark, sets, monkeypatch):
    models = [(0, BoostedTrees(trees=4))]
    original_sum = shards.Shards.sum
    partition_counts = set()
    expected = train_trees(sets, models)

    def spy_sum(self, *args, **kwargs):
        partition_counts.add(self.blocks.getNumPartitions())
        return original_sum(self, *args, **kwargs)

    monkeypatch.setattr(shards.Shards, "n_cores", 3)
    monkeypatch.setattr(shards.Shards, "sum", spy_sum)
    monkeypatch.setattr(shards, "UPDATES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "_REPLAYED_SPLITS", 0)
    assert_equal_trees(
        train_trees(make_example_sets(spark, FIT_EXAMPLES, n_shards=20), models),
        expected,
    )
    assert partition_counts == {3}


def test_merging_small_shards_per_task_and_fit_preserves_trees(spark, monkeypatch):
    fits = [make_examples(40_000, 7, seed=seed) for seed in (0, 1)]
    original_sum = shards.Shards.sum
    captured = []
    configs = (
        BoostedTrees(2, 4, bins=8),
        BoostedTrees(1, column_share=0.9, bins=8),
        LeafLimitedTrees(2, 4, bins=8),
    )
    models = [(fit, settings) for settings in configs for fit in (0, 1)]
    expected = train_trees(make_example_sets(spark, fits, n_shards=10), models)

    def spy_sum(self, *args, **kwargs):
        if not captured:
            captured.extend(
                [
                    self.blocks.map(sorted).collect(),
                    self.blocks.getStorageLevel().deserialized,
                ]
            )
        return original_sum(self, *args, **kwargs)

    monkeypatch.setattr(shards.Shards, "n_cores", 3)
    monkeypatch.setattr(shards.Shards, "sum", spy_sum)
    monkeypatch.setattr(boosting, "_REPLAYED_SPLITS", 0)
    assert_equal_trees(
        train_trees(make_example_sets(spark, fits, n_shards=18), models), expected
    )
    assert captured == [[[0, 2, 4], [1, 3, 5]] * 3, True]


def test_joint_bins_are_computed_once_per_fit(monkeypatch):
    examples = make_examples(40_000, 9)
    layout = HistogramLayout(9, 16, 5, 16)
    original_joint_cells = histograms._joint_cells
    calls = []
    models = {
        model_no: BoostedTrees(column_share=fraction)
        for model_no, fraction in enumerate(np.linspace(0.5, 1, 20))
    }
    cuts = {0: np.tile(np.linspace(-2, 2, 15), (9, 1))}
    block = histograms.binned_rows(
        layout, cuts, dict.fromkeys(models, 0), lambda _: examples
    )
    samples, _ = boosting._draw_samples(
        layout, models, dict.fromkeys(models, 0), seed=1
    )
    requests = {model_no: (sample, [], [0]) for model_no, sample in samples.items()}
    monkeypatch.setattr(
        histograms,
        "_joint_cells",
        lambda *args: calls.append(args[-1]) or original_joint_cells(*args),
    )
    assert dict(
        histograms.node_histograms(
            layout, LOG_LOSS, False, 1, dict.fromkeys(models, []), requests, block
        )
    )
    assert 0 < len(calls) == len(set(calls)) < 10


def test_cache_eviction_preserves_trees(spark, sets, monkeypatch):
    models = [(0, BoostedTrees(trees=8, depth=2))]
    expected = train_trees(sets, models)
    original_draw_samples = boosting._draw_samples

    def evict_and_draw_samples(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_draw_samples(*args)

    monkeypatch.setattr(boosting, "_draw_samples", evict_and_draw_samples)
    monkeypatch.setattr(boosting, "_REPLAYED_SPLITS", 0)
    monkeypatch.setattr(shards, "UPDATES_PER_CHECKPOINT", 3)
    assert_equal_trees(train_trees(sets, models), expected)


def test_resuming_from_any_snapshot_matches_uninterrupted_training(
    spark, sets, monkeypatch
):
    monkeypatch.setattr(boosting, "REPORT_TREES", 2)
    models = [
        (0, BoostedTrees(6, 5, column_share=0.9)),
        (1, LeafLimitedTrees(5)),
        (1, BoostedTrees(3, l1=10_000)),
    ]
    snapshots = []
    expected = dict(boost(sets, models, report=snapshots.append))
    assert [sorted(snapshot) for snapshot in snapshots] == [[0, 1, 2], [0, 1]]
    assert snapshots[1][0].features.max() >= sets.n_dense
    for partial_models in (snapshots[0] | {0: snapshots[1][0]}, {1: snapshots[1][1]}):
        resumed = dict(boost(sets, models, begun=partial_models))
        assert_equal_trees(
            [resumed[model_no] for model_no in expected], expected.values()
        )
    with pytest.raises(ValueError, match="fewer trees"):
        dict(boost(sets, models, begun=expected))


@pytest.mark.parametrize(
    "wrong", [{"trees": 0}, {"leaves": 0}, {"bins": 1}, {"column_share": 0}, {"l2": -1}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        BoostedTrees(**wrong)


def test_shapley_values_sum_to_log_odds_for_deep_trees(sets):
    (trees,) = train_trees(
        sets, [(0, LeafLimitedTrees(2, 30, 127, min_leaf_rows=2, **NO_SUBSAMPLING))]
    )
    ensemble = with_covers(sets, 0, trees)
    values = to_dense_matrix(FIT_EXAMPLES[0])[:50]
    reconstructed = ensemble.base_value() + sum(ensemble.shapley(values).values())
    np.testing.assert_allclose(reconstructed, ensemble.log_odds(values), atol=1e-12)


def test_random_forest_averages_distinct_trees(sets):
    forests = dict(
        grow_forests(
            sets,
            [(0, RandomForest(n_trees, 8, min_leaf_rows=3)) for n_trees in (1, 20)],
        )
    )
    holdout = make_examples(2000, seed=2)
    tree_mse, forest_mse = (
        np.mean((forests[model_no].margins(holdout.features) - holdout.targets) ** 2)
        for model_no in (0, 1)
    )
    assert (
        len(set(forests[1].n_splits)) > 1
        and forest_mse < 0.85 * tree_mse
        and forest_mse < 0.65 * holdout.targets.var()
    )
