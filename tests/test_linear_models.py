"""Tests for linear models against MLlib and closed-form solutions. All data is synthetic."""

from dataclasses import replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector

from cohortwise.models import logistic
from cohortwise.models.examples import select_batch_rows
from cohortwise.models.logistic import fit_linear_models
from cohortwise.models.losses import SQUARED_ERROR
from cohortwise.models.settings import Logistic, Ridge
from tests.support import to_dense_matrix, make_example_sets, make_examples


def mllib_coefficients(spark, examples, width, c):
    (dense, indices, values), rows = examples.features, []
    for dense_row, (index,), (value,), label in zip(
        dense, indices, values, examples.targets.tolist()
    ):
        rows.append(
            (
                SparseVector(
                    width,
                    [*range(len(dense_row)), len(dense_row) + index],
                    [*dense_row, value],
                ),
                label,
            )
        )
    estimator = LogisticRegression(
        regParam=1 / (len(rows) * c), standardization=False, tol=1e-14, maxIter=300
    )
    model = estimator.fit(
        spark.createDataFrame(rows, ["features", "label"]).coalesce(1)
    )
    return [*model.coefficients, model.intercept]


def test_logistic_models_fitted_together_match_mllib(spark):
    fits = [make_examples(400, n_levels=3), make_examples(400, n_levels=5, seed=1)]
    sets = make_example_sets(spark, fits)
    models = [(0, Logistic(0.01)), (0, Logistic(10.0)), (1, Logistic(1.0))]
    fitted = dict(fit_linear_models(sets, models))
    for model_no, (fit, settings) in enumerate(models):
        expected = mllib_coefficients(spark, fits[fit], sets.widths[fit], settings.c)
        np.testing.assert_allclose(
            [*fitted[model_no].weights, fitted[model_no].intercept], expected, atol=1e-4
        )


def test_shared_warm_start_across_penalties_reaches_same_minima_in_fewer_steps(
    spark, monkeypatch
):
    examples = make_examples(20_000)
    original_advance = logistic._advance
    steps = []
    models = [(0, Logistic(c)) for c in (1e-4, 0.1, 1.0, Logistic.c, 10.0, 100.0)]

    def fit_and_count_steps(model_specs):
        steps.clear()
        fitted = dict(
            fit_linear_models(make_example_sets(spark, [examples]), model_specs)
        )
        return [
            [fitted[model_no].intercept, *fitted[model_no].weights]
            for model_no in range(len(model_specs))
        ], len(steps)

    monkeypatch.setattr(
        logistic, "_advance", lambda *args: steps.append(original_advance(*args))
    )
    cold_coefs, n_cold_steps = fit_and_count_steps(models)
    monkeypatch.setattr(logistic, "SHARED_START_ROWS", 20_000)
    warm_coefs, n_warm_steps = fit_and_count_steps(models)
    np.testing.assert_allclose(warm_coefs, cold_coefs, atol=1e-5)
    assert n_warm_steps < 0.7 * n_cold_steps
    np.testing.assert_allclose(
        fit_and_count_steps(models[1:2])[0], warm_coefs[1:2], atol=1e-11
    )


def fit_with_warm_start(min_rows, spark, examples, monkeypatch):
    """Return the fitted coefficients and the number of passes that loaded the full dataset."""
    sets = make_example_sets(spark, [examples], n_shards=2)
    full_shard_reads = spark.sparkContext.accumulator(0)

    def with_read_counter(provider):
        return lambda fit, **batch_kwargs: full_shard_reads.add(
            not batch_kwargs
        ) or provider(fit, **batch_kwargs)

    monkeypatch.setattr(logistic, "SHARED_START_ROWS", 0)
    monkeypatch.setattr(logistic, "ROUGH_START_ROWS", min_rows)
    ((_, model),) = fit_linear_models(
        replace(sets, shards=sets.shards.map(with_read_counter)), [(0, Logistic())]
    )
    return [model.intercept, *model.weights], full_shard_reads.value / 2


def test_subsample_warm_start_reaches_same_minimum_in_fewer_full_passes(
    spark, monkeypatch
):
    examples = make_examples(200_000)
    cold_coefs, n_cold_passes = fit_with_warm_start(10**9, spark, examples, monkeypatch)
    warm_coefs, n_warm_passes = fit_with_warm_start(
        200_000, spark, examples, monkeypatch
    )
    np.testing.assert_allclose(warm_coefs, cold_coefs, atol=1e-5)
    assert 0 < n_warm_passes <= 0.6 * n_cold_passes


def test_learns_class_missing_from_warm_start_subsample(spark, monkeypatch):
    examples = make_examples(4000)
    examples.targets[select_batch_rows(examples.draws, (0, logistic._LEAST_PARTS))] = 0
    cold_result, warm_result = (
        fit_with_warm_start(min_rows, spark, examples, monkeypatch)
        for min_rows in (10**9, 4000)
    )
    assert warm_result == cold_result


def test_high_cardinality_categorical_matches_mllib(spark):
    examples = make_examples(30_000, n_levels=10_000)
    sets = make_example_sets(spark, [examples], n_shards=4)
    ((_, model),) = fit_linear_models(sets, [(0, Logistic(1.0))])
    expected = mllib_coefficients(spark, examples, sets.widths[0], 1.0)
    assert len(model.weights) > 10_000
    np.testing.assert_allclose([*model.weights, model.intercept], expected, atol=1e-3)


def test_logistic_fit_converges_on_separable_data(spark):
    examples = make_examples(400)
    separable = examples._replace(
        targets=(examples.features.dense[:, 0] > 0).astype(float)
    )
    ((_, model),) = fit_linear_models(
        make_example_sets(spark, [separable]), [(0, Logistic(100.0))]
    )
    assert model.weights[0] > 10 * max(map(abs, model.weights[1:]))


def test_ridge_regression_matches_closed_form_solution(spark):
    examples = make_examples(300)
    design_matrix = np.column_stack([to_dense_matrix(examples), np.ones(300)])
    expected = np.linalg.solve(
        design_matrix.T @ design_matrix + np.diag([1 / 0.1] * 9 + [0]),
        design_matrix.T @ examples.targets,
    )
    ((_, model),) = fit_linear_models(
        make_example_sets(spark, [examples]), [(0, Ridge(0.1))], SQUARED_ERROR
    )
    np.testing.assert_allclose([*model.weights, model.intercept], expected, atol=1e-8)
    np.testing.assert_allclose(
        model.margins(examples.features), design_matrix @ expected, atol=1e-7
    )
