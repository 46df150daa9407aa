"""Tests for metric edge cases, calibration and the outputs of the evaluation jobs."""

import json

import numpy as np
import pandas as pd
import pytest

from cohortwise.operators import metrics
from cohortwise.operators.frames import create_local_table
from cohortwise.plans import evaluation
from tests import brute_force
from tests.support import assert_same_rows, read_written_csv, to_pandas


def make_scores_df(spark, **models):
    rows = [
        (name, int(label), float(p))
        for name, columns in models.items()
        for label, p in zip(*columns)
    ]
    return create_local_table(
        spark, rows, "model_name string, outcome_binary int, p double"
    )


def test_metrics_for_worked_example_and_single_class_inputs(spark, either_size):
    scores_df = make_scores_df(
        spark,
        a=([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8]),
        good=([1, 1], [0.5, 1]),
        poor=([0], [0]),
    )
    expected = {
        "model_name": ["a", "good", "poor"],
        "f1": [2 / 3, 1, 0],
        "auc_roc": [0.75, None, None],
        "auc_pr": [5 / 6, None, None],
        "brier": [0.158125, 0.125, 0],
        "ece": [0.1375, 0.25, 0],
    }
    assert_same_rows(
        to_pandas(metrics.model_metrics(scores_df, ["model_name"])), expected
    )


def test_scores_on_threshold_or_bin_edge(spark):
    scores_df = make_scores_df(spark, a=([1] * 101, np.arange(101) / 100))
    costs = to_pandas(metrics.threshold_costs(scores_df, []))
    assert (costs.fn == costs.threshold_pct).all()
    assert (
        to_pandas(metrics.calibration_curve(scores_df, []))
        .sort_values("bin_no")
        .n.tolist()
        == [11] + [10] * 9
    )


def expected_auc_metrics(scores):
    return [
        {"model_name": name, "n": len(group), "n_good": group.outcome_binary.sum()}
        | {"auc_roc": brute_force.roc_auc(group.outcome_binary, group.p)}
        | {"auc_pr": brute_force.average_precision(group.outcome_binary, group.p)}
        for name, group in scores.groupby("model_name")
        if group.outcome_binary.nunique() == 2
    ]


def read_logged_scores(study):
    return study.sql(
        "SELECT DISTINCT model_name, patient_id, p, outcome_binary, split_name FROM predictions"
        " JOIN patients USING (patient_id) LEFT JOIN split_members USING (patient_id)"
        " WHERE p IS NOT NULL AND outcome_binary IN (0, 1)"
    )


def test_binned_auc_is_within_tolerance(study):
    actual = study.run(evaluation.approximate_ranking_metrics).dropna()
    assert_same_rows(
        actual, expected_auc_metrics(read_logged_scores(study)), atol=0.001
    )


def test_binned_auc_handles_scores_in_single_bin(spark):
    scores_df = make_scores_df(
        spark, a=(np.arange(200) >= 120, 0.7 + np.arange(200) * 1e-12)
    )
    assert_same_rows(
        to_pandas(metrics.binned_ranking_metrics(scores_df, ["model_name"])),
        expected_auc_metrics(to_pandas(scores_df)),
    )


def test_evaluation_job_writes_test_split_results(study, tmp_path):
    holdout_metrics = study.run(evaluation.evaluate_saved_model, tmp_path).query(
        "split_name == 'test'"
    )
    assert_same_rows(holdout_metrics, read_written_csv(tmp_path / "confusion_matrix"))
    roc_points = read_written_csv(tmp_path / "roc_points").sort_values("point_no")
    assert np.trapezoid(roc_points.tpr, roc_points.fpr) == pytest.approx(
        holdout_metrics.auc_roc.item()
    )
    assert len(read_written_csv(tmp_path / "class_report")) == 4


def test_missing_model_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        evaluation.evaluate_saved_model(spark, str(tmp_path))
