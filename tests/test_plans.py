"""Tests for the scans, shuffles and broadcasts in the physical plans for large tables."""

import re

import pytest

from cohortwise.jobs import JOBS


@pytest.fixture
def plan_of(study, spark, as_if_large, capsys):
    def explain(job):
        df = JOBS[job](spark, study.folder)
        df.explain()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    ["clip_ranges", "standardize_measures", "select_subcohort", "treatment_what_if"],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(plan_of, job):
    assert not re.search("Exchange|Python|InArrow", plan_of(job))


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("nmb_curve")
    assert (
        "ReadSchema: struct<patient_id:bigint,treatment_arm:string,treatment_cost:double>"
        in plan
    )
    assert re.search(r"PushedFilters: .*EqualTo\(model_name,logistic\)", plan)


def test_predictions_are_partially_aggregated_before_single_shuffle(plan_of):
    plan = plan_of("guided_savings")
    assert "partial_collect_set(" in plan
    assert len(re.findall(r"Exchange hashpartitioning\(patient_id", plan)) == 2


@pytest.mark.parametrize("job", ["risk_percentiles", "model_leaderboard"])
def test_ranking_windows_are_partitioned_by_slice(plan_of, spark, monkeypatch, job):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    windows = re.findall(r"windowspecdefinition\(([^()]*)", plan_of(job))
    # Only check windows ordered by value; the others process one row per slice or per model.
    value_windows = [
        window
        for window in windows
        if re.search(r"(value|equal_weight_risk)#\d+ ASC", window)
    ]
    assert value_windows and all("_slice#" in window for window in value_windows)


def test_worklist_limit_is_applied_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of("highest_risk_by_site"))


@pytest.mark.parametrize("job", ["engineer_intake_features"])
def test_lookup_too_large_to_broadcast_uses_equi_join(plan_of, job):
    assert not re.search("Broadcast|Cartesian", plan_of(job))
