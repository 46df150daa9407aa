"""Tests for single-feature sweeps against fully rescoring the modified rows. Data and models are synthetic."""

import numpy as np
import pytest

from cohortwise.models import trees
from cohortwise.models.network import Network
from cohortwise.models.trees import TreeEnsemble

RNG = np.random.default_rng(0)
FEATURES = RNG.normal(size=(200, 4)).round(1)
NETWORK = Network([4, 5, 3, 1], "tanh", RNG.normal(size=47))


def make_random_tree(depth):
    if not depth:
        return {"value": RNG.normal(), "cover": 1}
    split = {
        "feature": int(RNG.integers(4)),
        "threshold": round(RNG.normal(), 1),
        "cover": 2**depth,
    }
    return split | {
        "left": make_random_tree(depth - 1),
        "right": make_random_tree(depth - 1),
    }


@pytest.mark.parametrize(
    "model",
    [NETWORK, TreeEnsemble([make_random_tree(depth) for depth in (0, 1, 4, 4, 5)])],
)
def test_sweep_matches_full_scoring_at_each_grid_value(model, monkeypatch):
    monkeypatch.setattr(trees, "_RANGES_AT_ONCE", 3)
    grid = np.random.default_rng(1).permutation(np.arange(-15, 15) / 10)
    for feature_idx in range(4):
        expected = [
            model.log_odds(np.where(np.arange(4) == feature_idx, value, FEATURES))
            for value in grid
        ]
        np.testing.assert_allclose(
            model.swept(FEATURES, feature_idx, grid), expected, atol=1e-12
        )
