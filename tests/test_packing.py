"""Tests for lossless array packing on synthetic data."""

import pickle

import numpy as np
import pytest

from cohortwise.operators.packing import pack, unpack


@pytest.mark.parametrize("n_rows", [0, 5, 70_000])
@pytest.mark.parametrize("order", ["C", "F"])
def test_round_trip_is_bitwise_identical(n_rows, order):
    rng = np.random.default_rng(0)
    special_values = rng.choice([0.0, -0.0, np.nan, np.inf, 5e-324], n_rows)
    matrix = np.column_stack(
        [
            special_values,
            rng.random(n_rows),
            np.arange(n_rows) % 256,
            np.arange(n_rows) % 257,
        ]
    )
    for values in (
        matrix,
        matrix.astype(np.float32),
        matrix[:, :0],
        special_values,
        special_values > 0,
        -np.arange(n_rows) // 9,
    ):
        actual = unpack(pickle.loads(pickle.dumps(pack(values))), order)
        assert (actual.dtype, actual.shape, actual.tobytes()) == (
            values.dtype,
            values.shape,
            values.tobytes(),
        )
        assert actual.flags[order]


def test_fixed_precision_measures_compress_to_under_a_third():
    measures = np.random.default_rng(0).normal(100, 20, (20_000, 6)).round(1)
    assert len(pickle.dumps(pack(measures))) < measures.nbytes / 3
