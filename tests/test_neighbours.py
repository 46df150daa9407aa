"""Tests for block-partitioned nearest neighbour search against brute force. Non-study data is synthetic."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import cloudpickle

from cohortwise.models.examples import Examples, ExampleSets
from cohortwise.models.neighbours import EXACT_SEARCH, SearchConfig, nearest_neighbours
from cohortwise.models.oversampling import find_minority_neighbours
from cohortwise.operators.shards import Shards
from cohortwise.sources.saved_models import load_linear_model
from cohortwise.sources.tables import read_split_patients
from tests.support import to_dense_matrix, make_example_sets, make_examples


def found_and_true_distances(search_result, n_levels):
    """Return each row's distances to its returned neighbours and to its true five nearest, plus the result blocks."""
    blocks = [block for blocks in search_result.blocks.collect() for block in blocks]
    values = to_dense_matrix(Examples.stack([block.rows for block in blocks]), n_levels)
    neighbours = np.vstack(
        [to_dense_matrix(block.pool, n_levels)[block.nearest] for block in blocks]
    )
    keys = np.vstack(
        [
            np.column_stack([block.rows.keys, block.pool.keys[block.nearest]])
            for block in blocks
        ]
    )
    assert (np.diff(np.sort(keys)) > 0).all() and len(set(keys[:, 0])) == len(keys)
    true_distances = [
        np.sort(np.linalg.norm(values - row, axis=1))[1:6] for row in values
    ]
    return (
        np.linalg.norm(neighbours - values[:, None], axis=2),
        np.array(true_distances),
        blocks,
    )


@pytest.mark.parametrize("block_rows", [4, 60, 5000])
def test_exact_search_matches_brute_force_and_splits_duplicate_cluster(
    spark, block_rows
):
    n = min(100 * block_rows, 1500)
    examples = make_examples(n)
    for feature_array in examples.features:
        feature_array[: n // 3] = feature_array[0]
    result = nearest_neighbours(
        make_example_sets(spark, [examples]).shards,
        {0: n},
        replace(EXACT_SEARCH, block_rows=block_rows),
    )
    distances, true_distances, blocks = found_and_true_distances(result, n_levels=5)
    np.testing.assert_allclose(distances, true_distances, atol=1e-12)
    assert (
        len(distances) == n
        and max(len(block.nearest) for block in blocks) <= 3 * block_rows
    )


def test_default_search_reaches_90_percent_recall(spark, trainable_study):
    patients_df = read_split_patients(spark, trainable_study.folder).filter(
        "outcome_binary IN (0, 1)"
    )
    example_sets = ExampleSets.of(
        load_linear_model(spark, trainable_study.folder).with_features(patients_df)
    )
    distances, true_distances, blocks = found_and_true_distances(
        find_minority_neighbours(example_sets, SearchConfig(block_rows=50))[0],
        n_levels=0,
    )
    assert (
        len(blocks) > 40 and np.mean(distances <= true_distances[:, -1:] + 1e-12) >= 0.9
    )


@pytest.mark.parametrize("cell_rows", [3, 16])
def test_exact_search_with_cells_matches_brute_force(spark, cell_rows):
    examples = make_examples(1500)
    for feature_array in examples.features:
        feature_array[:300] = feature_array[0]
    search_config = replace(EXACT_SEARCH, block_rows=500, cell_rows=cell_rows)
    result = nearest_neighbours(
        make_example_sets(spark, [examples]).shards, {0: 1500}, search_config
    )
    distances, true_distances, _ = found_and_true_distances(result, n_levels=5)
    np.testing.assert_allclose(distances, true_distances, atol=1e-12)


def test_large_group_uses_few_blocks_and_reaches_90_percent_recall(spark):
    examples = make_examples(n := 150_000, n_dense=10)
    result = nearest_neighbours(make_example_sets(spark, [examples]).shards, {0: n})
    blocks = [block for blocks in result.blocks.collect() for block in blocks]
    values = to_dense_matrix(examples)
    keys = np.vstack(
        [
            np.column_stack([block.rows.keys, block.pool.keys[block.nearest]])
            for block in blocks
        ]
    )
    assert len(blocks) < 32 and sorted(keys[:, 0]) == list(range(n))
    true_neighbours = [
        np.argpartition(np.linalg.norm(values - values[key], axis=1), 5)[:6]
        for key in keys[::750, 0]
    ]
    assert (
        np.mean(
            [
                np.isin(row_keys[1:], nearest)
                for row_keys, nearest in zip(keys[::750], true_neighbours)
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("scale", "shift", "n_levels"),
    [(1, 0, 40), (1, 1000, 5), (1e25, 0, 5), (1e-25, 0, 0)],
)
def test_exact_search_handles_values_beyond_float32_and_rare_levels(
    spark, scale, shift, n_levels
):
    examples = make_examples(1500, n_levels=n_levels)
    examples.features.dense[:] = examples.features.dense * scale + shift
    result = nearest_neighbours(
        make_example_sets(spark, [examples]).shards,
        {0: 1500},
        replace(EXACT_SEARCH, cell_rows=40),
    )
    distances, true_distances, _ = found_and_true_distances(result, n_levels)
    np.testing.assert_allclose(distances, true_distances, rtol=1e-9)


def test_fixed_precision_measures_are_packed_for_shuffle(spark, monkeypatch):
    examples, original_exchange = (
        make_examples(n := 20_000, n_dense=16),
        Shards.exchange,
    )
    examples.features.dense[:], shuffle_bytes = examples.features.dense.round(
        1
    ), spark.sparkContext.accumulator(0)

    def instrumented_exchange(shards, send, count):
        def count_bytes_and_send(block):
            for shard_id, payload in send(block):
                shuffle_bytes.add(len(cloudpickle.dumps(tuple(payload))))
                yield shard_id, payload

        return original_exchange(shards, count_bytes_and_send, count)

    monkeypatch.setattr(Shards, "exchange", instrumented_exchange)
    result = nearest_neighbours(
        make_example_sets(spark, [examples]).shards,
        {0: n},
        SearchConfig(block_rows=5000),
    )
    assert (
        result.blocks.map(
            lambda blocks: sum(len(block.nearest) for block in blocks)
        ).sum()
        == n
    )
    assert 0 < shuffle_bytes.value < 4 * examples.features.dense.nbytes
