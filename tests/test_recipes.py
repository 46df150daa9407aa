"""Tests for applying a preprocessing recipe to a block of synthetic rows."""

import tracemalloc

import numpy as np
import pytest

from cohortwise.models.recipes import FeatureEngineeringStats, PreprocessingRecipe


def test_preprocessing_makes_one_copy_and_does_not_mutate_input():
    values, original = (
        np.random.default_rng(0).normal(size=(50_000, 10)) for _ in range(2)
    )
    recipe = PreprocessingRecipe(
        np.zeros(1, np.int32),
        limits=np.tile([-1.0, 2.0], (10, 1)),
        scaling=np.tile([0.5, 3.0], (10, 1)),
    )
    tracemalloc.start()
    actual = recipe.numbers(values)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.5 * values.nbytes
    np.testing.assert_equal(
        [actual, values], [(original.clip(-1, 2) - 0.5) / 3, original]
    )


@pytest.mark.parametrize("n_rows", [0, 300, 50_000])
def test_percentile_uses_rank_of_highest_score_at_or_below_risk(n_rows):
    rng = np.random.default_rng(0)
    scores, counts = np.unique(
        np.append(rng.normal(size=20_000).round(4), [-3, 3, 500]), return_counts=True
    )
    stats = FeatureEngineeringStats({}).with_score_counts(scores, counts)
    risks = np.append(
        rng.normal(size=n_rows).round(4), [-1e9, -3.0001, -3, 0, 3, 3.0001, 500, 1e300]
    )
    expected = np.append(0, stats.ranks)[np.searchsorted(scores, risks, "right")]
    np.testing.assert_array_equal(
        stats.percentiles(np.append(risks, np.nan)), np.append(expected, np.nan)
    )
