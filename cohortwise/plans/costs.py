"""Predict each patient's total cost of care."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.expressions import array, literal, number, over
from cohortwise.models import selection
from cohortwise.models.budgets import COST_BUDGET, Budget
from cohortwise.models.examples import Examples, Vectors
from cohortwise.models.losses import SQUARED_ERROR
from cohortwise.models.selection import FOLDS, HOLDOUT_FIT
from cohortwise.models.stored_cohort import TEST, Target
from cohortwise.models.training_sets import TrainingTask, TrainingSets
from cohortwise.operators.frames import (
    derive_columns,
    project,
    create_local_table,
    summarize,
)
from cohortwise.operators.stage import compute_column_moments
from cohortwise.plans.training import get_fit_log, build_trials_table
from cohortwise.protocol import CATEGORICALS, KEY, MEASURES, SEED
from cohortwise.sources.outputs import OutputFolder
from cohortwise.sources.storage import checkpoint
from cohortwise.sources.tables import read_split_patients

COST_INPUTS = (*MEASURES, *CATEGORICALS)
# Train on the standardized cost so that regularization penalties do not depend on the currency.
_SCALED_COST_TARGET = Target(
    "scaled_cost", "scaled_cost IS NOT NULL", SQUARED_ERROR, "basic"
)
_RESULT_SCHEMA = (
    f"model_name string, {KEY} bigint, total_cost double, predicted_cost double, "
    "rmse double, r2 double, is_best boolean"
)


def predict_care_costs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: Budget = COST_BUDGET,
    seed: int = SEED,
) -> DataFrame:
    """Tune a linear model, a random forest and boosted trees, then predict the cost of each holdout patient.

    Features are the ten measures and three categorical columns, never a cost or the outcome. Each row includes its
    model's holdout error, and the model with the lowest RMSE is flagged as best. Writes the ``trials``,
    ``holdout_metrics``, ``predictions`` and feature ``importance`` tables. Returns an empty DataFrame if there are
    fewer non-null training costs than folds.
    """
    patients_df = read_split_patients(spark, data_dir)
    cost_stats = compute_column_moments(
        patients_df.filter(HOLDOUT_FIT.learns), ["total_cost"]
    )["total_cost"]
    if cost_stats.n < FOLDS:
        return create_local_table(spark, [], _RESULT_SCHEMA)
    output = OutputFolder(spark, out_dir, "care-costs", data_dir)
    scale = cost_stats.population_std or 1.0
    scaled_df = derive_columns(
        patients_df,
        scaled_cost=f"(total_cost - {number(cost_stats.mean)}) / {number(scale)}",
    )
    folds_df = selection.with_folds(scaled_df, seed=seed, stratum="0")
    fits = [HOLDOUT_FIT, *selection.build_cv_fits()]
    datasets = TrainingSets(
        folds_df,
        fits,
        oversample=False,
        seed=seed,
        ledger=get_fit_log(output),
        target=_SCALED_COST_TARGET,
    )

    trials = selection.search(
        datasets,
        budget,
        lambda tasks, role: [-mse for mse in datasets.squared_errors(tasks, role)],
    )
    tasks = [
        TrainingTask(HOLDOUT_FIT, settings)
        for settings in selection.get_best_settings(trials).values()
    ]
    model_names = array(literal(task.settings.family) for task in tasks)
    scored_df = derive_columns(
        datasets.score(tasks, TEST), model_name=f"{model_names}[task_no]"
    )
    with_costs_df = scored_df.join(
        project(read_split_patients(spark, data_dir, "test"), KEY, "total_cost"), KEY
    )
    unscaled_df = derive_columns(
        with_costs_df, predicted_cost=f"{number(cost_stats.mean)} + {number(scale)} * p"
    )
    predictions_df = output.parquet(
        "predictions",
        project(unscaled_df, "model_name", KEY, "total_cost", "predicted_cost"),
    )

    mse_trials = [replace(trial, merit=-trial.merit * scale**2) for trial in trials]
    table_builders = {
        "holdout_metrics": lambda: checkpoint(_holdout_metrics(predictions_df)),
        "trials": lambda: build_trials_table(
            mse_trials, spark, "mean_squared_error"
        ).coalesce(1),
        "importance": lambda: _permutation_importance(datasets, tasks, scale),
    }
    # The metrics table has one row per model, so it is safe to broadcast.
    return predictions_df.join(
        output.csv_tables(table_builders)["holdout_metrics"].hint("broadcast"),
        "model_name",
    )


def _holdout_metrics(predicted: DataFrame) -> DataFrame:
    mse = "avg(pow(total_cost - predicted_cost, 2))"
    variance = "IF(min(total_cost) = max(total_cost), 0, var_pop(total_cost))"
    metrics_df = summarize(
        predicted,
        ["model_name"],
        rmse=f"sqrt({mse})",
        r2=f"1 - try_divide({mse}, {variance})",
    )
    return derive_columns(
        metrics_df,
        is_best=f"row_number() {over(order='rmse NULLS LAST, model_name')} = 1",
    )


def _permutation_importance(
    datasets: TrainingSets, tasks: Sequence[TrainingTask], scale: float
) -> DataFrame:
    """Compute the increase in each model's holdout mean squared error when one feature at a time is permuted."""
    baseline_mses = datasets.squared_errors(tasks, TEST)
    rows = []
    for feature_idx, name in enumerate(COST_INPUTS):
        for task, baseline_mse, permuted_mse in zip(
            tasks,
            baseline_mses,
            datasets.squared_errors(
                tasks, TEST, partial(_permute_feature, feature_idx)
            ),
        ):
            rows.append(
                (task.settings.family, name, (permuted_mse - baseline_mse) * scale**2)
            )
    importance_df = create_local_table(
        datasets.spark, rows, "model_name string, input string, importance double"
    )
    return derive_columns(
        importance_df,
        importance_rank=f"row_number() {over(['model_name'], 'importance DESC, input')}",
    )


def _permute_feature(place: int, examples: Examples) -> Vectors:
    vectors = Vectors(*(matrix.copy() for matrix in examples.features))
    permutation = np.argsort(examples.draws)
    for matrix in (
        [vectors.dense]
        if place < len(MEASURES)
        else [vectors.positions, vectors.values]
    ):
        matrix[:, place % len(MEASURES)] = matrix[permutation, place % len(MEASURES)]
    return vectors
