"""Tests for shards and distributed statistics, checked against NumPy on synthetic data."""

import operator
import os

import numpy as np
import pytest

from cohortwise.operators import shard_statistics
from cohortwise.operators.frames import TooManyRowsError
from cohortwise.operators.shard_statistics import (
    equal_count_cuts,
    interpolated_quantiles,
    compute_moments,
    value_counts,
)
from cohortwise.operators.shards import MAX_SHARD_ROWS, Shards, compute_shard_count
from cohortwise.operators.stage import Moments


@pytest.fixture(scope="module")
def matrix():
    """Return a matrix with partly missing, heavily tied, wide-range, constant and all-NaN columns."""
    rng = np.random.default_rng(0)
    partly_missing = np.where(rng.random(5000) < 0.2, np.nan, rng.normal(1e6, 1, 5000))
    wide_range = rng.choice([-1, 1], 5000) * 10 ** rng.uniform(-30, 30, 5000)
    return np.column_stack(
        [
            partly_missing,
            rng.integers(3, size=5000),
            wide_range,
            np.full(5000, 0.1),
            np.full(5000, np.nan),
        ]
    )


@pytest.fixture(scope="module")
def shards(spark, matrix):
    blocks = [
        {"all": chunk, "none": chunk[:0]} for chunk in np.split(matrix, [0, 1, 3000])
    ]
    return Shards(spark, spark.sparkContext.parallelize(blocks, 4), 4).cached()


def test_moments(shards, matrix):
    actual = compute_moments(shards, operator.getitem, ["all", "none"])
    varying_columns = matrix[:, :3]
    stddevs = [np.nanstd(varying_columns, axis=0, ddof=ddof) for ddof in (1, 0)]
    expected = [
        np.isfinite(varying_columns).sum(axis=0),
        np.nanmean(varying_columns, axis=0),
        *stddevs,
        np.nanmax(abs(varying_columns), axis=0),
    ]
    np.testing.assert_allclose(actual["all"][:3], np.transpose(expected), rtol=1e-9)
    assert actual["all"][3:] == [Moments(5000, 0.1, 0, 0, 0.1), Moments()] and set(
        actual["none"]
    ) == {Moments()}


def test_quantiles_and_cut_points_are_exact(shards, matrix):
    probabilities = [0, 0.01, 0.5, 0.99, 1]
    actual = interpolated_quantiles(
        shards, operator.getitem, ["all", "none"], probabilities
    )
    np.testing.assert_allclose(
        actual["all"][:4],
        np.nanquantile(matrix[:, :4], probabilities, axis=0).T,
        rtol=1e-12,
    )
    assert np.isnan(actual["all"][4]).all() and np.isnan(actual["none"]).all()
    expected = np.nanquantile(
        matrix[:, :4], np.arange(1, 8) / 8, axis=0, method="inverted_cdf"
    ).T
    assert (
        equal_count_cuts(shards, operator.getitem, ["all"], 8)["all"][:4] == expected
    ).all()


def test_cut_points_on_random_shards_take_at_most_three_passes_despite_skew(
    spark, matrix, monkeypatch
):
    random_shards = Shards(
        spark, spark.sparkContext.parallelize(np.split(matrix[:, :4], 2), 2), 2
    )
    reduce_calls = []
    original_reduce = Shards.reduce
    monkeypatch.setattr(
        Shards, "reduce", lambda *args: reduce_calls.append(1) or original_reduce(*args)
    )
    expected = np.nanquantile(
        matrix[:, :4], np.arange(1, 16) / 16, axis=0, method="inverted_cdf"
    ).T
    np.testing.assert_array_equal(
        equal_count_cuts(random_shards, lambda block, _: block, [0], 16)[0], expected
    )
    assert len(reduce_calls) <= 3


@pytest.mark.parametrize("most_fetched", [0, 10**6])
@pytest.mark.parametrize("parts", [4, 32])
def test_cut_points_are_exact_on_range_partitioned_shards(
    spark, matrix, parts, most_fetched, monkeypatch
):
    sorted_values = np.sort(matrix[:, :4], axis=0)
    range_shards = Shards(
        spark, spark.sparkContext.parallelize(np.split(sorted_values, [3, 4500]), 3), 3
    )
    monkeypatch.setattr(shard_statistics, "MOST_FETCHED_VALUES", most_fetched)
    expected = np.nanquantile(
        sorted_values, np.arange(1, parts) / parts, axis=0, method="inverted_cdf"
    ).T
    np.testing.assert_array_equal(
        equal_count_cuts(range_shards, lambda block, _: block, [0], parts)[0], expected
    )


def test_value_counts(shards, matrix):
    actual = value_counts(shards, lambda block, key: block[key][:, 1], ["all"])["all"]
    np.testing.assert_array_equal(actual, np.unique(matrix[:, 1], return_counts=True))
    with pytest.raises(TooManyRowsError):
        value_counts(shards, lambda block, key: block[key][:, 1], ["all"], limit=2)


def test_sum_raises_above_key_limit(shards):
    with pytest.raises(TooManyRowsError):
        shards.sum(lambda block: enumerate(block["all"]), limit=100)


@pytest.mark.parametrize("n_rows", [0, 2, 1000])
def test_rows_round_trip_with_one_block_per_shard(spark, n_rows, as_if_large):
    sharded = Shards.of(
        spark.range(n_rows).selectExpr("id AS `a.key`"), "a.key", 4, lambda batch: batch
    )
    blocks = [batch["a.key"].to_pylist() for batch in sharded.blocks.collect()]
    assert len(blocks) == 4 and all(block == sorted(block) for block in blocks)
    assert sorted(
        sharded.to_frame(lambda batch: [batch], "`a.key` int").collect()
    ) == list(zip(range(n_rows)))


def test_shard_count_is_at_least_two_and_respects_max_shard_rows():
    assert compute_shard_count(0) == compute_shard_count(8000) == 2
    assert all(
        10**exponent / compute_shard_count(10**exponent) <= MAX_SHARD_ROWS
        for exponent in range(13)
    )


def test_exchanges_are_computed_once_and_shuffles_are_cleaned_up(spark):
    sc, shuffle_counts = spark.sparkContext, []
    number_shards = Shards(spark, sc.parallelize([1, 2], 2), 2)
    n_sent = sc.accumulator(0)
    tracker = sc._jsc.sc().env().mapOutputTracker()
    first_shuffle_id = sc._jsc.sc().newShuffleId()

    def count_live_shuffles():
        return sum(
            tracker.getNumAvailableOutputs(shuffle_id) > 0
            for shuffle_id in range(first_shuffle_id, first_shuffle_id + 20)
        )

    def generate_exchanges():
        for factor in (1, 10, 100):
            yield number_shards.exchange(
                lambda block, factor=factor: n_sent.add(1)
                or [(block - 1, block * factor)],
                2,
            )
            shuffle_counts.append(count_live_shuffles())

    received = number_shards.receive(
        generate_exchanges(), lambda payloads: [(0, sum(payloads))]
    ).blocks.collect()
    assert received == [(1, [1, 10, 100, 2, 20, 200]), (2, [])]
    assert (
        n_sent.value == 6 and shuffle_counts == [1, 2, 3] and count_live_shuffles() == 0
    )


@pytest.mark.parametrize("count", [17, 70])
def test_reduce_over_many_shards_merges_only_on_executors(spark, count):
    def merge(left, right):
        return left[0] + right[0], left[1] | right[1] | {os.getpid()}

    many_shards = Shards(
        spark, spark.sparkContext.parallelize(range(count), count), count
    )
    total, merge_pids = many_shards.reduce(lambda block: (block, set()), merge)
    assert total == sum(range(count)) and os.getpid() not in merge_pids
