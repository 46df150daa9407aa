"""Tests on small synthetic tables with boundary values and hand-calculated expected results."""

from datetime import UTC, date, datetime
from math import exp

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.jobs import JOBS
from cohortwise.operators import economics, metrics
from cohortwise.operators.frames import create_local_table
from cohortwise.sources.tables import SCHEMAS, table_path

# Log-odds = (age - 50) / 10, plus 1 for the Enhanced arm. Age is imputed with 50 and clipped to [30, 70].
LINEAR_TERMS = {
    "term": ["intercept", "age", "treatment_arm_Enhanced"],
    "kind": ["intercept", "number", "indicator"],
    "input_name": ["", "age", "treatment_arm"],
    "category": ["", "", "Enhanced"],
    "fill_value": [1, 50, 0],
    "low_limit": [1, 30, 0],
    "high_limit": [1, 70, 1],
    "center": [0, 50, 0],
    "spread": [1, 10, 1],
    "coefficient": [0, 1, 1],
}
SIGMOID_1 = 1 / (1 + exp(-1))
SUNDAY_NIGHT = datetime(2025, 1, 12, 23, 59, 59, tzinfo=UTC)
MONDAY = datetime(2025, 1, 13, tzinfo=UTC)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on tables given as column dicts. Omitted columns are null, except IDs, which increment from 1."""

    def run_job(job_name, **tables):
        for name, columns in (tables | {"linear_terms": LINEAR_TERMS}).items():
            n_rows = len(next(iter(columns.values())))
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            defaults = dict.fromkeys(schema.names, [None] * n_rows) | {
                schema.names[0]: range(1, n_rows + 1)
            }
            pq.write_table(
                pa.table(defaults | columns, schema), table_path(tmp_path, name)
            )
        return JOBS[job_name](spark, str(tmp_path))

    return run_job


def assert_rows(df, columns, expected):
    actual = sorted(
        map(tuple, df.select(*columns.split()).collect()), key=lambda row: row[0]
    )
    assert actual == [pytest.approx(row) for row in expected]


def make_scores_from_counts(spark, **group_counts):
    """Build a DataFrame of ``part``, ``p`` and ``outcome_binary`` from each group's (TN, FP, FN, TP) counts."""
    cells = [(0.4, 0), (0.5, 0), (0.4, 1), (0.5, 1)]
    rows = [
        (group, *cell)
        for group, counts in group_counts.items()
        for cell, n in zip(cells, counts)
        for _ in range(n)
    ]
    return create_local_table(spark, rows, "part string, p double, outcome_binary int")


# Every z-score is -1, 0 or 1: BMI is 20, 25 and 30, and the missing ldl is imputed with 100.
THREE_PATIENTS = {
    "age": [40, 50, 60],
    "sbp": [140, 130, 120],
    "hba1c": [5, 6, 7],
    "ldl": [90, None, 110],
    "height_cm": [200, 200, 200],
    "weight_kg": [80, 100, 120],
    "smoking_status": ["Never", "Former", "Current"],
    "exercise_freq": [1, None, 4],
    "treatment_cost": [4000, 5000, 6000],
}


def test_engineered_features(run):
    columns = "patient_id age_hba1c_interaction cvd_risk_score treatment_intensity_ratio exercise_deficit"
    expected = [(1, 1, -0.3, 3000, 1.6), (2, 0, 0.08, 3000, 0.5), (3, 1, 0.5, 3000, 0)]
    assert_rows(run("engineer_features", patients=THREE_PATIENTS), columns, expected)


def test_equal_weight_risk(run):
    risks_df = run("risk_percentiles", patients=THREE_PATIENTS)
    assert_rows(
        risks_df,
        "equal_weight_risk cohort_percentile",
        [(-2, 1 / 3), (0.5, 2 / 3), (3, 1)],
    )


def test_classification_report(spark):
    report_df = metrics.classification_report(
        metrics.confusion(make_scores_from_counts(spark, all=(6, 2, 1, 1)), []), []
    )
    expected = [
        ("Good", 1 / 3, 0.5, 0.4, 0.7),
        ("Poor", 6 / 7, 0.75, 0.8, 0.7),
        ("macro avg", 25 / 42, 0.625, 0.6, 0.7),
        ("weighted avg", 158 / 210, 0.7, 0.72, 0.7),
    ]
    assert_rows(report_df, "row_name precision recall f1 accuracy", expected)


def test_subgroups_of_ten_are_excluded_but_count_toward_overall_metrics(spark):
    scores_df = make_scores_from_counts(
        spark, a=(1, 0, 0, 10), b=(0, 4, 4, 4), ten=(4, 0, 0, 6)
    )
    subgroups_df = metrics.metrics_by_subgroup(scores_df, [], {"Part": "part"})
    assert_rows(
        subgroups_df,
        "subgroup f1 f1_gap disparity",
        [("a", 1, -1 / 6, False), ("b", 0.5, 1 / 3, True)],
    )
    assert_rows(
        metrics.fairness_gaps(subgroups_df, []),
        "n_groups gap_pct passed",
        [(2, 50, False)],
    )


def test_overfit_gap(spark):
    scores_df = make_scores_from_counts(
        spark, train=(5, 0, 0, 5), test=(4, 1, 1, 4)
    ).withColumnRenamed("part", "split_name")
    gaps_df = metrics.overfit_gaps(metrics.model_metrics(scores_df, ["split_name"]), [])
    assert_rows(gaps_df, "f1_drop auc_drop overfit", [(0.2, 0.2, True)])


@pytest.fixture
def valued(spark):
    """Return scored patients whose net benefit at 50,000 per QALY is ``53,000 * p - 12,500 - treatment_cost``."""
    rows = [
        ("Control", 0.5, 1000.0, 1),
        ("Control", 0.0, 3000.0, 0),
        ("Enhanced", 1.0, 11_000.0, 0),
    ]
    return create_local_table(
        spark,
        rows,
        "treatment_arm string, p double, treatment_cost double, outcome_binary int",
    )


def test_cost_summary_curves_and_segments(valued):
    arm_totals_df = economics.aggregate_arm_totals(valued)
    columns = "baseline_downstream mean_expected_downstream total_saving mean_nmb"
    assert_rows(
        economics.summary(arm_totals_df, [50_000]),
        columns,
        [(24_000, 18_500, 49_500, 9000)],
    )
    endpoints_df = economics.net_benefit_curves(arm_totals_df).where(
        "treatment_arm = 'Enhanced' AND point_no IN (0, 99)"
    )
    assert_rows(endpoints_df, "wtp mean_nmb", [(0, -13_000), (200_000, 157_000)])
    segments_df = economics.rank_segments(arm_totals_df, {"Treatment": "treatment_arm"})
    assert_rows(
        segments_df,
        "nmb_rank segment total_nmb",
        [(1, "Enhanced", 29_500), (2, "Control", -2500)],
    )


def test_spend_per_success_risk_guided_spend_and_price_sensitivity(valued):
    spend_df = economics.spend_per_success(valued, ["treatment_arm"])
    assert_rows(
        spend_df,
        "treatment_arm success_pct cost_per_success",
        [("Control", 50, 4000), ("Enhanced", 0, 11_000)],
    )
    guided_spend_df = economics.compare_risk_guided_spend(valued, [])
    assert_rows(
        guided_spend_df,
        "high_risk_share current_per_100 guided_per_100",
        [(1 / 3, 500_000, 2_200_000 / 3)],
    )
    sensitivity_df = economics.price_sensitivity(valued.where("p = 1"), [], [-50, 25])
    assert_rows(
        sensitivity_df,
        "price nmb nmb_change",
        [(6000, 34_500, 6000), (15_000, 25_500, -3000)],
    )


def test_treatment_arms_are_compared_on_same_patients(run):
    patients = {"age": [50] * 10, "treatment_arm": ["Standard"] * 10}
    scenarios_df = run("treatment_what_if", patients=patients).where("patient_id = 1")
    enhanced_row = ("Enhanced", 53_000 * SIGMOID_1 - 24_500, True, False)
    expected = [
        ("Control", 12_500, False, False),
        enhanced_row,
        ("Standard", 9000, False, True),
    ]
    assert_rows(scenarios_df, "offered_arm nmb is_best is_current", expected)
    probability_gain = SIGMOID_1 - 0.5
    icer_df = run("standardized_icer", patients=patients).where(
        "comparison LIKE '%Control'"
    )
    expected = [
        (
            "Enhanced vs Control",
            (10_500 - 33_000 * probability_gain) / (0.4 * probability_gain),
        ),
        ("Standard vs Control", None),
    ]
    assert_rows(icer_df, "comparison icer", expected)


# Record 1 is duplicated, and patient 7's latest record arrives out of order, before the one it corrects.
RECORDS = {
    "record_id": [1, 1, 2, 3],
    "patient_id": [7, 7, 8, 7],
    "age": [17, 17, None, 100],
    "recorded_at": [SUNDAY_NIGHT, SUNDAY_NIGHT, SUNDAY_NIGHT, MONDAY],
    "received_at": [datetime(2025, 2, day, tzinfo=UTC) for day in (9, 9, 5, 1)],
}


def test_triage_keeps_latest_record(run):
    triage_df = run("stream_patient_triage", intake_records=RECORDS)
    assert_rows(
        triage_df, "patient_id record_id p", [(7, 3, 1 / (1 + exp(-2))), (8, 2, 0.5)]
    )


def test_intake_quality_deduplicates_and_groups_by_event_date(run):
    daily_quality_df = run("stream_intake_quality", intake_records=RECORDS).where(
        "feature = 'age'"
    )
    expected = [(date(2025, 1, 12), 2, 1, 1, 0), (date(2025, 1, 13), 1, 0, 0, 0)]
    assert_rows(
        daily_quality_df, "record_date n_records n_missing n_below n_above", expected
    )


def test_drift_monitor_uses_weekly_windows_starting_monday(run):
    weekly_drift_df = run(
        "stream_drift_monitor",
        intake_records=RECORDS,
        patients={"age": [10, 17, 50, 60]},
    )
    expected = [(date(2025, 1, 6), 1, 0.5), (date(2025, 1, 13), 1, 1)]
    assert_rows(
        weekly_drift_df.where("feature = 'age'"),
        "week_start n_batch ks_statistic",
        expected,
    )


def test_model_monitor_counts_failed_and_unlabelled_scores(run):
    scores = {
        "patient_id": [1, 1, 2, 3, 9],
        "p": [0.5, 0.5, 0.8, None, 0.2],
        "model_name": ["m"] * 5,
    }
    tables = {
        "predictions": scores | {"scored_at": [MONDAY] * 5},
        "patients": {"outcome_binary": [1, 0, 1]},
    }
    columns = "n_scores n_failed mean_p tp fp f1 brier"
    assert_rows(
        run("stream_model_monitor", **tables),
        columns,
        [(4, 1, 0.5, 1, 1, 2 / 3, 0.445)],
    )
