"""Tests for imputation, feature engineering, the model matrix and oversampling."""

import numpy as np
import pandas as pd
import pytest

from cohortwise.functions import clinical
from cohortwise.functions.expressions import literal, rounded
from cohortwise.models.neighbours import SearchConfig
from cohortwise.models.oversampling import smote
from cohortwise.models.preparation import Preparation
from cohortwise.operators.cleaning import MedianModeImputer, Standardizer, Winsorizer
from cohortwise.operators.encoding import CategoryEncoder
from cohortwise.operators.frames import derive_columns, project, create_local_table
from cohortwise.operators.imputation import ChainedImputer
from cohortwise.operators.joins import TASK_ROWS_SETTING
from cohortwise.plans import preprocessing
from cohortwise.protocol import ENGINEERED_FEATURES, MEASURES
from cohortwise.sources.tables import read_split_patients
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_written_csv,
    session_settings,
    to_pandas,
)


def test_clinical_formulas(spark):
    rows = [
        (80.0, 180.0, 120, 80, 5.0, 90.0),
        (82.0, 175.0, 135, 85, 6.2, 120.0),
        (120.0, 175.0, 160, 100, 9.0, 200.0),
    ]
    schema = (
        "weight_kg double, height_cm double, sbp int, dbp int, hba1c double, ldl double"
    )
    actual_df = project(
        create_local_table(spark, [*rows, (80.0, 0.0, None, 90, None, None)], schema),
        bmi=clinical.bmi(),
        pressure=clinical.mean_arterial_pressure(),
        pulse=clinical.pulse_pressure(),
        score=clinical.metabolic_score(),
        band=clinical.bmi_band(),
    )
    assert list(map(tuple, actual_df.collect())) == [
        (24.69, 93.33, 40, 0, "Normal"),
        (26.78, 101.67, 50, 3, "Overweight"),
        (39.18, 120.0, 60, 5, "Obese"),
        (None, None, None, 1, None),
    ]


def test_rounding_matches_numpy(spark):
    actual = to_pandas(project(spark.range(20_000), x=rounded("id / 1000", 2))).x
    assert (actual == np.round(np.arange(20_000) / 1000, 2)).all()


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash\\u0041",
        "${spark.app.name}",
        "line\nbreak",
        "\U0001f600",
        "",
    ]
    values += [-3, 0.1, 5e-324, True, None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_chained_imputation_is_close_to_least_squares(study):
    values = study.patients[list(MEASURES)].to_numpy(float)
    actual = study.run(preprocessing.impute_chained).sort_values("patient_id")
    imputed = actual[list(MEASURES)].to_numpy()
    is_missing = np.isnan(values)
    assert (imputed[~is_missing] == values[~is_missing]).all() and (
        actual.n_filled == is_missing.sum(axis=1)
    ).all()
    rmse = np.sqrt(
        ((imputed - brute_force.impute_chained_least_squares(values)) ** 2).sum(axis=0)
        / is_missing.sum(axis=0)
    )
    assert (rmse < 0.2 * np.nanstd(values, axis=0)).all()


@pytest.fixture(scope="module")
def gapped(spark):
    """Return a DataFrame with missing values where y is about 2x, ``flat`` is constant and ``void`` is all null."""
    noise = np.random.default_rng(0).normal(0, 0.1, 20)
    rows = [
        (x, x if x % 7 else None, 2 * x + noise[x] if x % 5 != 1 else None, 0.1, None)
        for x in range(20)
    ]
    return create_local_table(
        spark, rows, "id int, x double, y double, flat double, void double"
    )


def test_chained_imputation_handles_all_null_and_constant_columns(spark, gapped):
    imputer = ChainedImputer.fit(gapped, ["x", "y", "flat", "void"])
    unseen_pattern_df = create_local_table(
        spark, [(30, 30.0, None, None, 4.0)], gapped.schema
    )
    imputed = to_pandas(imputer.transform(gapped.union(unseen_pattern_df)))
    np.testing.assert_allclose(
        imputed[["x", "y"]], np.outer(imputed.id, [1, 2]), atol=0.3
    )
    np.testing.assert_allclose(imputed.flat, 0.1)
    assert imputed.void.dropna().tolist() == [4.0]


def test_pass_per_regression_fit_matches_missingness_pattern_fit(gapped):
    pattern_imputer, multi_pass_imputer = (
        ChainedImputer.fit(gapped.coalesce(1), ["x", "y"], pattern_bytes=limit)
        for limit in (1 << 20, 0)
    )
    assert len(pattern_imputer.sweeps) == len(multi_pass_imputer.sweeps) < 10
    assert_same_rows(
        to_pandas(multi_pass_imputer.transform(gapped)),
        to_pandas(pattern_imputer.transform(gapped)),
    )


def test_winsorizing_and_scaling_handle_all_null_and_constant_columns(spark, tmp_path):
    schema = "x double, flat double, void double"
    columns = ["x", "flat", "void"]
    df = create_local_table(
        spark, [(x, 0.1, None) for x in (50.0, 100.0, 150.0, 280.0, None)], schema
    )
    Winsorizer.fit(df, columns, 0.1, 0.9).save(spark, str(tmp_path))
    Standardizer.fit(df, columns).save(spark, str(tmp_path))
    winsorized = to_pandas(
        Winsorizer.load(spark, str(tmp_path)).transform(derive_columns(df, void="9D"))
    )
    assert_same_rows(
        winsorized,
        {"x": [65, 100, 150, 241, None], "flat": [0.1] * 5, "void": [9.0] * 5},
    )
    scaled = to_pandas(Standardizer.load(spark, str(tmp_path)).transform(df))
    assert (
        scaled.x.std(ddof=0) == pytest.approx(1)
        and (scaled.flat == 0).all()
        and scaled.void.isna().all()
    )


def test_categories_with_ties_nulls_and_unseen_levels(spark, tmp_path):
    schema = "kind string, void string"
    train_df = create_local_table(
        spark, [(kind, None) for kind in ("b", "b", "c", "c", "a", None)], schema
    )
    assert MedianModeImputer.fit(train_df, categories=["kind", "void"]).modes == {
        "kind": "b",
        "void": None,
    }
    CategoryEncoder.fit(train_df, ["kind", "void"], fill_nulls=True).save(
        spark, str(tmp_path)
    )
    encoder = CategoryEncoder.load(spark, str(tmp_path))
    assert encoder.names(drop_first=True) == ["kind_b", "kind_c"]
    encoded = encoder.transform(
        create_local_table(spark, [("a", None), (None, None), ("z", "z")], schema)
    ).collect()
    assert [(row.all_levels, row.drop_first, row.n_unseen) for row in encoded] == [
        ([1, 0, 0], [0, 0], 0),
        ([0, 1, 0], [1, 0], 0),
        ([0, 0, 0], [0, 0], 2),
    ]


def test_encoder_keeps_all_levels_of_high_cardinality_column(spark, either_size):
    remarks_df = spark.range(120_000).selectExpr(
        "format_string('remark %06d', id) AS remark", "string(id % 2) AS side"
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "50000"}):
        encoder = CategoryEncoder.fit(remarks_df, ["remark", "side"])
    (row,) = encoder.transform(remarks_df.where("remark = 'remark 110001'")).collect()
    assert (len(row.all_levels), np.flatnonzero(row.all_levels).tolist()) == (
        120_002,
        [110_001, 120_001],
    )
    assert (len(row.drop_first), np.flatnonzero(row.drop_first).tolist()) == (
        120_000,
        [110_000, 119_999],
    )
    positions_df = encoder.positions(drop_first=True).where(
        "position IN (110000, 119999)"
    )
    assert (
        [name for _, name in sorted(positions_df.collect())]
        == row.active_names
        == ["remark_remark 110001", "side_1"]
    )


def test_feature_job_overwrites_tables_on_rerun(study, tmp_path):
    study.run(preprocessing.engineer_features, tmp_path)
    features = study.run(preprocessing.engineer_features, tmp_path)
    assert_same_rows(read_written_csv(tmp_path / "engineered"), features)
    assert len(read_written_csv(tmp_path / "univariate_screen")) == len(
        ENGINEERED_FEATURES
    )


def test_model_matrix(study, spark, tmp_path):
    matrix = study.run(preprocessing.model_matrix, tmp_path)
    for preset, n_features in (("model", 19), ("basic", 10)):
        rows = matrix[matrix.preset == preset].merge(
            study.patients[["patient_id", "age"]]
        )
        numeric_features = np.stack(rows.numbers)
        feature_names = read_written_csv(tmp_path / preset / "positions")
        assert (
            numeric_features.shape == (study.patients.split_name.count(), n_features)
            and np.isfinite(numeric_features).all()
        )
        positions = {
            vector: list(range(len(rows[vector].iloc[0])))
            for vector in ("numbers", "indicators")
        }
        assert (
            feature_names.groupby("vector").position.agg(sorted).to_dict() == positions
        )
        training = numeric_features[rows.split_name == "train"]
        np.testing.assert_allclose(
            [training.mean(axis=0), training.std(axis=0) - 1], 0, atol=1e-9
        )
        assert (
            np.diff(numeric_features[rows.age.dropna().sort_values().index, 0]) >= 0
        ).all()
        reloaded_df = Preparation.load(spark, str(tmp_path / preset)).transform(
            read_split_patients(spark, study.folder)
        )
        assert_same_rows(
            to_pandas(reloaded_df), rows[["patient_id", "numbers", "indicators"]]
        )


def neighbour_distances(synthetic, vectors):
    """Return the distances from each synthetic row's base to its chosen neighbour and to its true fifth-nearest.

    All rows are validated, but distances are returned only for the first 2,000.
    """
    bases, neighbours = (
        vectors.loc[synthetic[name]].to_numpy() for name in ("base_id", "neighbour_id")
    )
    interpolated = bases + synthetic[["gap"]].to_numpy() * (neighbours - bases)
    np.testing.assert_allclose(np.stack(synthetic.iloc[:, -1]), interpolated)
    assert (
        synthetic.base_id != synthetic.neighbour_id
    ).all() and synthetic.gap.between(0, 1, "left").all()
    fifth_nearest_distances = [
        np.partition(np.linalg.norm(vectors.to_numpy() - base, axis=1), 5)[5]
        for base in bases[:2000]
    ]
    return np.linalg.norm(bases - neighbours, axis=1)[:2000], np.array(
        fifth_nearest_distances
    )


def test_oversampling_balances_classes(study):
    training = study.labelled.query("split_name == 'train'").set_index("patient_id")
    minority = brute_force.term_values(
        training[training.outcome_binary == 1], study.sql("FROM linear_terms")
    )
    synthetic = study.run(preprocessing.oversample_minority)
    assert len(synthetic) == len(training) - 2 * len(minority) and set(
        synthetic.outcome_binary
    ) == {1}
    distances, fifth_nearest_distances = neighbour_distances(synthetic, minority)
    assert distances.mean() <= 1.2 * fifth_nearest_distances.mean()


def test_oversampling_across_blocks_with_duplicate_vectors(spark, as_if_large):
    vectors = pd.DataFrame(np.random.default_rng(0).normal(size=(3000, 6)))
    vectors[:400] = 0.0
    rows = [
        (key, int(key >= 1200), vector)
        for key, vector in enumerate(vectors.to_numpy().tolist())
    ]
    rows = create_local_table(
        spark, rows, "patient_id bigint, outcome_binary int, features array<double>"
    )
    search_config = SearchConfig(block_rows=150)
    synthetic, repartitioned = (
        to_pandas(smote(df, search=search_config)) for df in (rows, rows.repartition(3))
    )
    assert len(synthetic) == 600
    assert sorted(zip(synthetic.base_id, synthetic.gap)) == sorted(
        zip(repartitioned.base_id, repartitioned.gap)
    )
    distances, fifth_nearest_distances = neighbour_distances(synthetic, vectors[:1200])
    assert distances.mean() <= 1.2 * fifth_nearest_distances.mean()


def test_smote_is_exact_for_single_block_and_empty_for_tiny_minority(spark):
    vectors = pd.DataFrame(np.random.default_rng(0).normal(size=(200, 3)))
    df = create_local_table(
        spark,
        enumerate(vectors.to_numpy().tolist()),
        "patient_id bigint, features array<double>",
    )
    synthetic = to_pandas(
        smote(derive_columns(df, outcome_binary="int(patient_id < 40)"))
    )
    distances, fifth_nearest_distances = neighbour_distances(synthetic, vectors[:40])
    assert (distances <= fifth_nearest_distances + 1e-12).all()
    assert smote(derive_columns(df, outcome_binary="int(patient_id < 5)")).isEmpty()
