"""Tests for the cost-effectiveness calculations and the output tables of the economics job."""

import pytest

from cohortwise.operators import economics
from cohortwise.operators.frames import derive_columns, create_local_table
from cohortwise.plans.economics import cost_effectiveness_report
from tests.support import assert_same_rows, read_written_csv

SCHEMA = "treatment_arm string, p double, treatment_cost double"


def aggregate_rows(spark, rows):
    return economics.aggregate_arm_totals(
        derive_columns(create_local_table(spark, rows, SCHEMA), outcome_binary="1")
    )


def test_expected_values_use_economic_assumptions(spark):
    df = create_local_table(spark, [("Standard", 0.5, 5000.0)], SCHEMA)
    assert economics.with_expected_values(df).first()[3:] == pytest.approx(
        (18_500, 0.65, 16_500, 9000)
    )
    high_wtp_assumptions = economics.EconomicAssumptions(willingness_to_pay=100_000)
    assert economics.with_expected_values(
        df, high_wtp_assumptions
    ).first().nmb == pytest.approx(41_500)


def test_icer_skips_small_arms(spark):
    rows = (
        [("Enhanced", 0.6, 12_000.0)] * 10
        + [("Control", 0.4, 1500.0)] * 10
        + [("Standard", 0.5, 5000.0)] * 9
    )
    (actual,) = economics.icer(aggregate_rows(spark, rows)).collect()
    assert (actual.delta_cost, actual.delta_qaly, actual.icer) == pytest.approx(
        (3900, 0.08, 48_750)
    )


def test_icer_is_null_without_qaly_gain(spark):
    rows = [("Enhanced", 0.4, 12_000.0), ("Control", 0.4, 1500.0)] * 10
    (actual,) = economics.icer(aggregate_rows(spark, rows)).collect()
    assert (actual.icer, actual.status) == (None, "Dominated/Inf")


@pytest.mark.parametrize(("scaled", "swing"), [(False, 0), (True, 5000)])
def test_list_prices_affect_tornado_only_when_scaling_observed_costs(
    spark, scaled, swing
):
    totals_df = aggregate_rows(
        spark, [("Enhanced", 0.5, 10_000.0), ("Control", 0.5, 1000.0)]
    )
    swings = {
        row.parameter: row.swing
        for row in economics.tornado_analysis(
            totals_df, scale_observed_costs=scaled
        ).collect()
    }
    assert (swings["treatment_cost_enhanced"], swings["treatment_cost_standard"]) == (
        swing,
        0,
    )


def test_economics_job_writes_output_tables(study, tmp_path):
    comparisons = study.run(cost_effectiveness_report, tmp_path)
    assert_same_rows(read_written_csv(tmp_path / "comparisons"), comparisons)
    row_counts = {
        name: len(read_written_csv(tmp_path / name))
        for name in ("cost_summary", "tornado", "nmb_curves")
    }
    assert row_counts == {"cost_summary": 4, "tornado": 12, "nmb_curves": 300}
    quartiles = read_written_csv(tmp_path / "actionable_segments").query(
        "dimension == 'Risk'"
    )
    assert quartiles.n.sum() == study.patients.treatment_cost.count()
