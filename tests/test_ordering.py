"""Tests for the skew-resistant operators: sliced windows, quantiles, range lookups and sampling."""

import numpy as np
import pandas as pd
import pytest

from cohortwise.operators import sampling
from cohortwise.operators.frames import (
    TooManyRowsError,
    collect_bounded,
    derive_columns,
    project,
    create_local_table,
)
from cohortwise.operators.ordering import (
    OrderedRows,
    with_row_number,
    percentile_rank,
    compute_slice_boundaries,
)
from cohortwise.operators.quantiles import exact_quantiles
from cohortwise.operators.ranges import RangeTable
from cohortwise.plans import cohorts
from tests.support import assert_same_rows, to_pandas


@pytest.fixture(scope="module")
def skewed():
    rng = np.random.default_rng(0)
    groups = rng.choice(["hot", "hot", "hot", None, "a", "b"], 600)
    return pd.DataFrame(
        {
            "group": groups,
            "value": rng.permutation(600) - 300.0,
            "n": rng.integers(9, size=600),
        }
    )


def test_running_totals_and_minima(spark, skewed, either_size):
    ordered = OrderedRows.by_value(
        spark.createDataFrame(skewed), ["group"], "value"
    ).running_sums(n="n")
    actual_df = ordered.running_min(
        "next", "value", descending=True, inclusive=False
    ).rows
    expected = skewed.fillna("none").sort_values("value")
    groups = expected.groupby("group")
    expected = expected.assign(
        cum_n=groups.n.cumsum(),
        total_n=groups.n.transform("sum"),
        next=groups.value.shift(-1),
    )
    assert_same_rows(
        to_pandas(actual_df.fillna("none")).astype({"value": int}),
        expected.astype({"value": int}),
    )


def test_row_number_with_multiple_sort_keys(spark, skewed, either_size):
    actual = to_pandas(
        with_row_number(spark.createDataFrame(skewed), [], ["-n", "value"], "place")
    ).sort_values("place")
    assert actual.place.tolist() == list(range(1, 601))
    assert (
        actual.value.tolist()
        == skewed.sort_values(["n", "value"], ascending=[False, True]).value.tolist()
    )


def test_slices_are_balanced_for_skewed_values(spark, as_if_large):
    values = 1 - np.logspace(-14, -1, 2000)
    boundaries = compute_slice_boundaries(
        spark.createDataFrame(pd.DataFrame({"value": values})), [], "value"
    )
    assert np.bincount(np.searchsorted(boundaries, values)).max() < 120


def test_percentile_rank_averages_ties(spark):
    df = create_local_table(
        spark, enumerate([10.0, 20.0, 20.0, 30.0, None]), "id int, x double"
    )
    assert_same_rows(
        to_pandas(percentile_rank(df, "x", r=[])),
        {"id": range(5), "r": [0.25, 0.625, 0.625, 1, None]},
    )


def test_quantiles_are_exact_for_any_distribution(spark):
    rng = np.random.default_rng(0)
    probabilities = [0, 0.01, 0.1, 0.5, 0.777, 1]
    samples = {
        "wide": rng.standard_cauchy(5000) * 10.0 ** rng.integers(-200, 200, 5000),
        "piled_up": np.append(1 + rng.random(60_000) * 1e-11, 1.0001),
        "tied": rng.choice([-1.5, -0.0, 0.0, 2.0], 999),
        "few": np.array([50.0, 100, 150, 280]),
        "single": np.array([7.0]),
    }
    rows = [(name, value) for name, values in samples.items() for value in values]
    rows += [("few", None), ("few", float("nan")), ("none", None), (None, 1.0)]
    actual = exact_quantiles(
        create_local_table(spark, rows, "name string, x double"),
        ["name"],
        "x",
        probabilities,
    )
    assert set(actual) == {(name,) for name in samples}
    for name, values in samples.items():
        np.testing.assert_allclose(
            actual[name,],
            np.quantile(values, probabilities),
            rtol=1e-12 if name == "wide" else 3e-16,
        )


def test_range_lookup(spark, either_size):
    ranges = [
        ("a", 0.0, 1.0, "first"),
        ("a", 1.0, 5.0, "second"),
        ("a", 7.0, None, "open"),
        ("b", 2.0, 3.0, "only"),
    ]
    ranges = create_local_table(
        spark, ranges, "g string, low double, high double, name string"
    )
    table = RangeTable(ranges, ["g"], cell=lambda value: f"floor({value} / 2)")
    probes = [
        ("a", -1.0),
        ("a", 0.0),
        ("a", 1.0),
        ("a", 5.0),
        ("a", 1e9),
        ("a", None),
        ("b", 2.5),
        ("c", 2.5),
    ]
    joined_df = table.attach(
        create_local_table(spark, probes, "g string, x double"), "x"
    )
    actual = {(g, x): name for g, x, name in joined_df.collect()}
    assert [actual[probe] for probe in probes] == [
        None,
        "first",
        "second",
        None,
        "open",
        None,
        "only",
        None,
    ]


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(TooManyRowsError, match="at most 5 levels"):
        collect_bounded(spark.range(6), "levels", limit=5)


def test_samples_have_exact_sizes(study):
    ids = study.patients.patient_id
    samples = dict(list(study.run(cohorts.sample_patients, size=300).groupby("method")))
    for method, size in (("without_replacement", 300), ("with_replacement", len(ids))):
        assert sorted(samples[method].draw_no) == list(range(1, size + 1))
        assert samples[method].patient_id.isin(ids).all()
        assert (
            abs(ids.searchsorted(samples[method].patient_id).mean() / len(ids) - 0.5)
            < 4 * (12 * size) ** -0.5
        )
    assert samples["without_replacement"].patient_id.is_unique
    assert samples["with_replacement"].patient_id.nunique() / len(ids) == pytest.approx(
        1 - 1 / np.e, abs=0.04
    )


def test_stratified_split_holds_out_20_percent_per_outcome_and_is_saved(
    study, tmp_path
):
    split = study.run(cohorts.stratified_split, tmp_path)
    assert sorted(split.patient_id) == study.labelled.patient_id.tolist()
    for _, split_names in split.groupby("outcome_binary").split_name:
        assert (split_names == "test").sum() == int(len(split_names) / 5 + 0.5)
    assert_same_rows(pd.read_parquet(tmp_path / "split_members.parquet"), split)


def test_folds_are_balanced_and_reshuffled_per_repeat(study):
    folds = study.run(cohorts.stratified_folds)
    sizes = (
        folds.groupby(["repeat_no", "outcome_binary"]).fold_no.value_counts().unstack()
    )
    assert sizes.shape == (6, 5) and (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()
    repeats = folds.pivot(index="patient_id", columns="repeat_no", values="fold_no")
    assert (
        repeats.index.tolist()
        == study.labelled.query("split_name == 'train'").patient_id.tolist()
    )
    assert all(
        0.1 < (repeats[a] == repeats[b]).mean() < 0.3
        for a, b in ((1, 2), (1, 3), (2, 3))
    )


@pytest.mark.parametrize(
    "draw",
    [
        sampling.stratified_split,
        sampling.stratified_folds,
        sampling.sample_with_replacement,
    ],
)
def test_sampling_depends_on_seed_but_not_partitioning(spark, draw):
    df = derive_columns(
        project(spark.range(500), patient_id="id"),
        outcome_binary="int(patient_id % 3 = 0)",
    )
    baseline = sorted(draw(df).collect())
    assert sorted(draw(df.repartition(3)).collect()) == baseline
    assert sorted(draw(df, seed=7).collect()) != baseline
