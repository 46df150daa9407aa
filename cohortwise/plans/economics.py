"""Health economics jobs: expected costs, net monetary benefit (NMB) and incremental cost-effectiveness ratios (ICER)."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.clinical import age_band
from cohortwise.functions.expressions import array, literal, number
from cohortwise.operators import economics
from cohortwise.operators.bootstrap import REPLICATES
from cohortwise.operators.economics import DEFAULT_ASSUMPTIONS, EconomicAssumptions
from cohortwise.operators.frames import derive_columns, project
from cohortwise.operators.ordering import top_k
from cohortwise.protocol import KEY, LABEL, SEED
from cohortwise.sources.outputs import OutputFolder
from cohortwise.sources.saved_models import load_linear_model, load_model
from cohortwise.sources.storage import checkpoint
from cohortwise.sources.tables import read_patients, read_scores, read_table

# The deployed model whose logged scores the economic reports use.
VALUED_MODEL = "logistic"
_HAS_COST = "treatment_cost IS NOT NULL"
_SEGMENT_COLUMNS = {
    "Treatment": "treatment_arm",
    "Age": "age_band",
    "Risk": "risk_quartile",
}
_SEGMENT_INPUTS = ("treatment_arm", "age", LABEL)


def _read_scored_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_patients(spark, data_dir).join(
        read_scores(spark, data_dir, models=[VALUED_MODEL]), KEY
    )


def _read_patients_with_cost(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read scored patients with a non-null cost, checkpointed because risk quartiles take multiple passes."""
    return checkpoint(
        project(
            _read_scored_patients(spark, data_dir).filter(_HAS_COST),
            "p",
            "treatment_cost",
            *columns,
        )
    )


def _aggregate_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return economics.aggregate_arm_totals(_read_scored_patients(spark, data_dir))


def _aggregate_by_segment(patients: DataFrame, **extra_group_exprs: str) -> DataFrame:
    return economics.aggregate_arm_totals(
        patients,
        age_band=age_band(),
        risk_quartile=economics.risk_quartile_expr(patients),
        **extra_group_exprs,
    )


def write_economic_tables(
    scored_df: DataFrame,
    output: OutputFolder,
    assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Write all economic tables for patients scored by any model, and return the ICER comparison of arms."""
    totals_df = checkpoint(_aggregate_by_segment(scored_df.filter(_HAS_COST)))
    tables = {
        "actionable_segments": lambda: economics.rank_segments(
            totals_df, _SEGMENT_COLUMNS, assumptions
        ),
        "comparisons": lambda: economics.icer(totals_df, assumptions=assumptions),
        "cost_summary": lambda: economics.summary(totals_df, assumptions=assumptions),
        "tornado": lambda: economics.tornado_analysis(totals_df, assumptions),
        "nmb_curves": lambda: economics.net_benefit_curves(
            totals_df, assumptions=assumptions
        ),
    }
    return output.csv_tables(tables)["comparisons"]


def cost_effectiveness_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the economics job: score the cohort with a saved model and report each arm's ICER.

    Uses the best model saved in ``model_dir`` if given, otherwise the saved linear model.
    """
    scored_df = load_model(spark, data_dir, model_dir).score(
        read_patients(spark, data_dir)
    )
    if model_dir:
        scored_df = checkpoint(
            project(scored_df, "p", "treatment_cost", *_SEGMENT_INPUTS)
        )
    return write_economic_tables(
        scored_df, OutputFolder(spark, out_dir, "economics", data_dir), assumptions
    )


def cost_effectiveness_uncertainty(
    spark: SparkSession,
    data_dir: str,
    assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS,
    model_dir: str | None = None,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Return each arm's incremental NMB with a bootstrap confidence interval, at four willingness-to-pay thresholds."""
    scored_df = load_model(spark, data_dir, model_dir).score(
        read_patients(spark, data_dir)
    )
    return economics.bootstrap_net_benefit(
        scored_df, assumptions=assumptions, replicates=replicates, seed=seed
    )


def patient_economics(
    spark: SparkSession,
    data_dir: str,
    assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute each patient's expected cost, QALY, potential saving, NMB and risk quartile."""
    patients = _read_patients_with_cost(spark, data_dir, KEY)
    expected_values_df = economics.with_expected_values(patients, assumptions)
    return derive_columns(
        expected_values_df, risk_quartile=economics.risk_quartile_expr(patients)
    ).drop("p", "treatment_cost")


def cost_summary(
    spark: SparkSession,
    data_dir: str,
    assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Summarize the cohort's expected costs, potential savings and NMB at four standard willingness-to-pay thresholds."""
    return economics.summary(
        _aggregate_by_arm(spark, data_dir), assumptions=assumptions
    )


def nmb_tornado(
    spark: SparkSession,
    data_dir: str,
    assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Run a one-way sensitivity analysis of mean NMB, varying each economic assumption by 50% in both directions."""
    return economics.tornado_analysis(_aggregate_by_arm(spark, data_dir), assumptions)


def nmb_curve(
    spark: SparkSession,
    data_dir: str,
    assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute each arm's mean NMB at willingness-to-pay thresholds from 0 to 200,000."""
    return economics.net_benefit_curves(
        _aggregate_by_arm(spark, data_dir), assumptions=assumptions
    )


def actionable_segments(
    spark: SparkSession,
    data_dir: str,
    assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Segment patients by arm, age band and risk quartile, and rank the segments by mean NMB."""
    totals_df = _aggregate_by_segment(
        _read_patients_with_cost(spark, data_dir, *_SEGMENT_INPUTS)
    )
    return economics.rank_segments(totals_df, _SEGMENT_COLUMNS, assumptions)


def icer_by_subgroup(
    spark: SparkSession,
    data_dir: str,
    assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute ICERs by site, age band and risk quartile to show where a more expensive arm is cost-effective."""
    totals_df = _aggregate_by_segment(
        _read_patients_with_cost(spark, data_dir, *_SEGMENT_INPUTS, "site_id"),
        site="site_id",
    )
    subgroups_df = economics.unpivot_totals_by_subgroup(
        totals_df, {"Site": "site", "Age": "age_band", "Risk": "risk_quartile"}
    )
    icer_df = economics.icer(subgroups_df, ["dimension", "subgroup"], assumptions)
    return icer_df.drop(
        "cost_comparator",
        "cost_reference",
        "qaly_comparator",
        "qaly_reference",
        "status",
    )


def cost_per_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost per good outcome for each treatment arm."""
    patients = read_patients(spark, data_dir).filter("treatment_arm IS NOT NULL")
    return economics.spend_per_success(patients, ["treatment_arm"])


def guided_savings(
    spark: SparkSession,
    data_dir: str,
    assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """For each deployed model, compare current spend with giving Enhanced only to predicted high-risk patients."""
    scored_df = read_scores(spark, data_dir).join(
        read_patients(spark, data_dir).filter(_HAS_COST), KEY
    )
    return economics.compare_risk_guided_spend(
        scored_df, ["model_name"], assumptions=assumptions
    )


def price_scenarios(
    spark: SparkSession,
    data_dir: str,
    assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute the sensitivity of each patient's NMB to changes of up to 50% in their treatment's list price."""
    return economics.price_sensitivity(
        _read_scored_patients(spark, data_dir), keep=[KEY], assumptions=assumptions
    )


def highest_risk_by_site(
    spark: SparkSession,
    data_dir: str,
    per_site: int = 10,
    assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return the ``per_site`` patients with the lowest probability of a good outcome at each site."""
    patients = _read_scored_patients(spark, data_dir).filter("site_id IS NOT NULL")
    top_risk_df = top_k(patients, ["site_id"], f"p, {KEY}", per_site, "risk_rank")
    with_sites_df = top_risk_df.join(
        read_table(spark, data_dir, "sites"), "site_id", "left"
    )
    output_columns = ("site_id", "risk_rank", "site_name", KEY, "treatment_arm", "p")
    return project(
        with_sites_df, *output_columns, potential_saving=assumptions.potential_saving()
    )


def treatment_what_if(
    spark: SparkSession,
    data_dir: str,
    assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Rescore every patient under each arm at its list price, and flag the arm with the highest NMB.

    Ties go to the cheaper arm. All three arms are compared within the patient's row to avoid a shuffle.
    """
    arm_prices = sorted(
        assumptions.list_prices.items(), key=lambda arm_price: arm_price[1]
    )
    scenarios = [
        {"treatment_arm": arm, "treatment_cost": price} for arm, price in arm_prices
    ]
    rescored_df = load_linear_model(spark, data_dir).score_scenarios(
        read_patients(spark, data_dir), scenarios
    )
    benefits_expr = array(
        assumptions.net_benefit(f"scenario_p[{i}]", number(price))
        for i, (_, price) in enumerate(arm_prices)
    )
    arms_expr = array(literal(arm) for arm, _ in arm_prices)
    return project(
        derive_columns(rescored_df, benefits=benefits_expr).selectExpr(
            "*", f"posexplode({arms_expr}) AS (offer_no, offered_arm)"
        ),
        KEY,
        "offered_arm",
        p="scenario_p[offer_no]",
        nmb="benefits[offer_no]",
        is_best="offer_no + 1 = array_position(benefits, array_max(benefits))",
        is_current="treatment_arm <=> offered_arm",
    )


def standardized_icer(
    spark: SparkSession,
    data_dir: str,
    assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute the ICER of assigning the whole cohort to one arm rather than another, at list prices.

    Sicker patients get the more expensive arm more often, which biases a comparison of arm means against it.
    Rescoring the same patients under each arm removes this confounding, as far as the saved linear model captures it.
    """
    counterfactuals_df = derive_columns(
        treatment_what_if(spark, data_dir, assumptions),
        treatment_arm="offered_arm",
        treatment_cost=assumptions.list_price("offered_arm"),
        **{LABEL: "int(NULL)"},
    )
    return economics.icer(
        economics.aggregate_arm_totals(counterfactuals_df), assumptions=assumptions
    )
