"""Validate feature attributions against brute-force Shapley values, and partial dependence against rescoring."""

import numpy as np
import pandas as pd
import pytest
from cohortwise.models.trees import TreeEnsemble
from cohortwise.operators.frames import create_local_table
from cohortwise.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import to_pandas


def term_values_for_split(study, split_name):
    patients = study.patients.query(f"split_name == '{split_name}'").set_index(
        "patient_id"
    )
    return brute_force.term_values(patients, study.sql("FROM linear_terms"))


@pytest.fixture(scope="module")
def shapley_values(study):
    values = term_values_for_split(study, "test")
    return pd.concat(
        pd.DataFrame(
            {"term": term, "term_value": values[term], "attribution": attributions}
        ).reset_index()
        for (term,), attributions in brute_force.shapley(
            values, study.sql("FROM tree_nodes"), order=1
        ).items()
    )


def expected_importance(attributions):
    means = attributions.attribution.abs().groupby(attributions.term).mean()
    ranks = means.rank(method="first", ascending=False).astype(int)
    return pd.DataFrame(
        {"mean_abs_attribution": means, "importance_rank": ranks}
    ).reset_index()


def test_ensemble_handles_single_leaf_tree_repeated_term_and_value_on_threshold(spark):
    splits = {1: ("a", 1.0, 10), 2: ("b", 0.0, 6), 4: ("a", 0.0, 4)}
    leaves = {3: (2.0, 4), 5: (-1.0, 2), 8: (0.5, 1), 9: (3.0, 3)}
    nodes = [
        ("", 1, node_id, False, term, threshold, 0.0, cover)
        for node_id, (term, threshold, cover) in splits.items()
    ]
    nodes += [
        ("", 1, node_id, True, "", 0.0, value, cover)
        for node_id, (value, cover) in leaves.items()
    ]
    nodes_df = create_local_table(
        spark, [*nodes, ("", 2, 1, True, "", 0.0, 0.25, 10)], SCHEMAS["tree_nodes"]
    )
    values = pd.DataFrame(
        [(1.0, 0.0, 9.0), (0.0, 0.0, 9.0), (2.0, 1.0, 9.0)],
        columns=["a", "b", "unused"],
    )
    ensemble = TreeEnsemble.from_table(nodes_df, list(values))
    assert ensemble.log_odds(values.to_numpy()).tolist() == [3.25, 0.75, 2.25]
    for order in (1, 2):
        actual = ensemble.shapley(values.to_numpy(), order)
        for terms, expected in brute_force.shapley(
            values, to_pandas(nodes_df), order
        ).items():
            np.testing.assert_allclose(
                actual.get(tuple(map(list(values).index, terms)), 0),
                expected,
                atol=1e-12,
            )
