"""Tests for joins and aggregations on skewed data, where a third of the rows share one key."""

import numpy as np
import pytest

from cohortwise.operators import blocks, joins
from cohortwise.operators.frames import create_local_table
from cohortwise.operators.ranges import RangeTable

N_ROWS = 9000
MANY_PARTITIONS_SETTINGS = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where ``x`` is a single hot key in a third of the rows and null in another third."""
    return spark.range(N_ROWS).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0.5D WHEN 1 THEN id % 90 / 90 END AS x"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_null_safe_join(spark, skewed, either_size, how):
    lookup_df = create_local_table(
        spark,
        [(0.5, "a"), (0.5, "b"), (None, "c"), (1 / 90, "d"), (7.0, "e")],
        "x double, y string",
    )
    expected_df = skewed.join(lookup_df, skewed.x.eqNullSafe(lookup_df.x), how).drop(
        lookup_df.x
    )
    assert sorted(
        joins.lookup_join(skewed, lookup_df, ["x"], how).collect(), key=str
    ) == sorted(expected_df.collect(), key=str)


def test_table_with_few_wide_rows_is_not_broadcastable(spark):
    assert joins.is_broadcastable(
        spark.range(1000).selectExpr("array(named_struct('text', 'x'))")
    )
    assert not joins.is_broadcastable(
        spark.range(40).selectExpr("array(named_struct('text', repeat('x', 1000000)))")
    )


def attach_ranges(df):
    ranges_df = create_local_table(
        df.sparkSession,
        [(0.0, 0.5, 1), (0.5, None, 2)],
        "low double, high double, half int",
    )
    return RangeTable(ranges_df, [], lambda value: f"floor({value} * 100)").attach(
        df, "x"
    )


def test_multi_stage_block_sums_match_direct_sums(skewed, monkeypatch):
    def sum_by_parity(batch):
        ids = batch["id"].to_numpy()
        return [
            ((parity,), np.array([ids[ids % 2 == parity].sum()])) for parity in (0, 1)
        ]

    monkeypatch.setattr(blocks, "CORES_PER_LANE", 1)
    totals = blocks.sum_blocks(skewed, sum_by_parity)
    assert [totals[(parity,)].item() for parity in (0, 1)] == [
        sum(range(parity, N_ROWS, 2)) for parity in (0, 1)
    ]
