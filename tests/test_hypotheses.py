"""Validate hypothesis tests against textbook definitions and published values."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from cohortwise.functions import distributions
from cohortwise.operators import two_sample
from cohortwise.operators.frames import project, create_local_table
from tests.support import to_pandas


def make_two_sample_df(spark, **features):
    """Build a long-format DataFrame from each feature's good-outcome and poor-outcome values."""
    rows = [
        (name, outcome, 2 * i + outcome, value)
        for name, (good, poor) in features.items()
        for outcome, values in ((1, good), (0, poor))
        for i, value in enumerate(values)
    ]
    return create_local_table(
        spark,
        rows,
        "feature string, outcome_binary int, patient_id bigint, value double",
    )


def test_tail_probabilities_match_published_values(spark):
    cases = [
        (distributions.normal_tail("1.959963984540054D", sides=2), 0.05),
        (distributions.normal_tail("30D"), 4.906713927148187e-198),
        (distributions.normal_tail("38D"), 0.0),
        (distributions.normal_tail("-1D", sides=2), 1.0),
        (distributions.normal_quantile("0.025D"), -1.959963984540054),
        (distributions.chi_square_tail("18.307038053275146D", "10"), 0.05),
        (distributions.chi_square_tail("600D", "2"), math.exp(-300)),
        (distributions.t_two_sided("2.228138851986273D", "10"), 0.05),
        (distributions.t_two_sided("-1D", "1"), 0.5),
        (distributions.t_two_sided("0D", "7"), 1.0),
        (distributions.t_two_sided("1.959963984540054D", "1e12"), 0.05),
        (distributions.t_critical("2", 0.05), 4.302652729749462),
        (distributions.t_power("sqrt(10)", "38", 0.05), 0.8689530),
        (distributions.t_power("0D", "38", 0.05), 0.05),
        (distributions.t_power("1e5D", "1e12", 0.05), 1.0),
        (distributions.chi_square_power("7.848860509D", 0.05), 0.8),
        (distributions.chi_square_power("7.848860509D", 0.05, dof="1"), 0.8),
        (distributions.chi_square_power("9.634688868D", 0.05, dof="2"), 0.8),
        (distributions.chi_square_power("0D", 0.05, dof="7"), 0.05),
        (distributions.chi_square_power("1e12D", 0.05, dof="7"), 1.0),
        (distributions.chi_square_critical("10", 0.05), 18.307038053275146),
        (distributions.kolmogorov_tail("1.3580986393225505D"), 0.05),
        (distributions.kolmogorov_tail("0.8275735551899077D"), 0.5),
        (f"int({distributions.t_two_sided('double(NULL)', '3')} IS NULL)", 1),
    ]
    actual = project(
        spark.range(1), **{f"case_{i}": expr for i, (expr, _) in enumerate(cases)}
    ).first()
    assert list(actual) == pytest.approx(
        [expected for _, expected in cases], rel=1e-7, abs=0
    )


def test_degenerate_groups_return_nulls_instead_of_raising(spark):
    df = make_two_sample_df(
        spark,
        all_equal=([0.1] * 3, [0.1] * 7),
        each_constant=([0.1] * 3, [0.7] * 3),
        lone_value=([1.0], [2.0, 3.0, 7.0]),
        one_sided=([1.0, 2.0, 4.0], [None]),
        two_each=([0.1, 0.7], [0.2, 1.3]),
    )
    actual = to_pandas(
        two_sample.with_t_test_power(two_sample.compare_groups(df, ["feature"]))
    ).set_index("feature")
    non_null_features = {
        name: set(actual.index[actual[name].notna()]) for name in actual
    }
    assert non_null_features["cohens_d"] == {"all_equal", "each_constant", "two_each"}
    assert (
        non_null_features["student_p"]
        == non_null_features["welch_p"]
        == non_null_features["welch_dof"]
        == {"two_each"}
    )
    assert non_null_features["equal_variance_p"] == {"lone_value"}
    assert non_null_features["p_value"] == {"each_constant", "lone_value", "two_each"}
    assert actual.cohens_d["each_constant"] == 0 and actual.u_good["all_equal"] == 10.5
    assert actual.power["all_equal"] == pytest.approx(0.05)


def test_normality_and_variance_checks_select_hypothesis_test(spark):
    normal = np.array([NormalDist().inv_cdf((i + 0.5) / 40) for i in range(40)])
    df = make_two_sample_df(
        spark,
        student=(normal, normal + 1),
        welch=(normal, 5 * normal),
        mann_whitney=(normal, np.exp(2 * normal)),
    )
    actual = to_pandas(two_sample.compare_groups(df, ["feature"]))
    assert len(actual) == 3 and (actual.feature == actual.test).all()
