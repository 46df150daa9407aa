"""Health economics: convert the probability of a good outcome into costs and quality-adjusted life years (QALYs).

Input rows have a probability ``p`` and a ``treatment_cost``. Cost, QALY and net benefit are linear in both,
so the rows are aggregated once by ``aggregate_arm_totals``. The comparisons and parameter sweeps are then
computed from those totals.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from cohortwise.functions.expressions import (
    array,
    literal,
    literal_list,
    lookup,
    number,
    quote,
    struct,
)
from cohortwise.operators.bootstrap import OBSERVED, REPLICATES, interval, resample
from cohortwise.operators.frames import (
    explode_subgroups,
    derive_columns,
    project,
    summarize,
)
from cohortwise.operators.ordering import with_row_number
from cohortwise.operators.quantiles import exact_quantiles
from cohortwise.protocol import ARMS, DECISION_THRESHOLD, LABEL, HAS_LABEL, SEED

WILLINGNESS_TO_PAY = (20_000, 50_000, 100_000, 150_000)
COMPARISONS = (
    ("Enhanced", "Control"),
    ("Standard", "Control"),
    ("Enhanced", "Standard"),
)
RISK_QUARTILES = ("Low Risk Q1", "Q2", "Q3", "High Risk Q4")
PRICE_MODIFIERS_PCT = (-50, -25, 0, 25, 50)
TORNADO_SCENARIOS = (("Low (-50%)", 0.5), ("High (+50%)", 1.5))
TORNADO_PARAMETERS = (
    "cost_good_outcome",
    "cost_bad_outcome",
    "qaly_good_outcome",
    "qaly_bad_outcome",
    "treatment_cost_standard",
    "treatment_cost_enhanced",
)
MIN_ARM_SIZE = 10
MIN_QALY_GAIN = 1e-6

_TOTAL_AGGREGATES = {
    "patients": "count(*)",
    "total_p": "sum(p)",
    "total_cost": "sum(treatment_cost)",
    "labelled": f"count_if({HAS_LABEL})",
    "good": f"count_if({LABEL} = 1)",
}


@dataclass(frozen=True)
class EconomicAssumptions:
    """Undiscounted prices and outcome values. Methods that return a string build SQL expressions from them."""

    cost_good_outcome: float = 2_000
    cost_bad_outcome: float = 35_000
    qaly_good_outcome: float = 0.85
    qaly_bad_outcome: float = 0.45
    treatment_cost_control: float = 1_500
    treatment_cost_standard: float = 5_000
    treatment_cost_enhanced: float = 12_000
    willingness_to_pay: float = 50_000

    @property
    def list_prices(self) -> dict[str, float]:
        return {
            "Control": float(self.treatment_cost_control),
            "Standard": float(self.treatment_cost_standard),
            "Enhanced": float(self.treatment_cost_enhanced),
        }

    def outcome_worth(self, good: bool) -> float:
        """Return an outcome's monetary value: QALYs times willingness to pay, minus downstream cost."""
        if good:
            return (
                self.willingness_to_pay * self.qaly_good_outcome
                - self.cost_good_outcome
            )
        return self.willingness_to_pay * self.qaly_bad_outcome - self.cost_bad_outcome

    def list_price(self, arm: str = "treatment_arm") -> str:
        """Build an expression for the arm's list price, defaulting to Control's if no arm matches exactly."""
        return lookup(arm, self.list_prices, self.list_prices["Control"])

    def downstream_cost(self, p: str = "p") -> str:
        return f"({number(self.cost_good_outcome)} * {p} + {number(self.cost_bad_outcome)} * (1 - {p}))"

    def qaly(self, p: str = "p") -> str:
        return f"({number(self.qaly_good_outcome)} * {p} + {number(self.qaly_bad_outcome)} * (1 - {p}))"

    def potential_saving(self, p: str = "p") -> str:
        """Build an expression for the expected cost saved if a good outcome were guaranteed."""
        return f"({number(self.cost_bad_outcome - self.cost_good_outcome)} * (1 - {p}))"

    def net_benefit(
        self, p: str = "p", cost: str = "treatment_cost", wtp: str | None = None
    ) -> str:
        """Build the net monetary benefit expression: QALYs times willingness to pay, minus all expected costs."""
        return f"({wtp or number(self.willingness_to_pay)} * {self.qaly(p)} - ({cost}) - {self.downstream_cost(p)})"


DEFAULT_ASSUMPTIONS = EconomicAssumptions()


def with_expected_values(
    rows: DataFrame, assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    return derive_columns(
        rows,
        expected_downstream=assumptions.downstream_cost(),
        expected_qaly=assumptions.qaly(),
        potential_saving=assumptions.potential_saving(),
        nmb=assumptions.net_benefit(),
    )


def risk_quartile_expr(rows: DataFrame) -> str:
    """Build an expression for the quartile of risk (1 - p) within ``rows``. Boundary values go to the lower quartile."""
    cut_points = exact_quantiles(rows, [], "1 - p", [0.25, 0.5, 0.75]).get(
        (), [None] * 3
    )
    when_clauses = " ".join(
        f"WHEN 1 - p <= {number(cut)} THEN {literal(name)}"
        for cut, name in zip(cut_points, RISK_QUARTILES)
    )
    return f"CASE {when_clauses} ELSE {literal(RISK_QUARTILES[-1])} END"


def aggregate_arm_totals(rows: DataFrame, **dimensions: str) -> DataFrame:
    """Compute additive totals by ``treatment_arm`` and the given dimensions, excluding rows with a null cost."""
    with_cost_df = rows.filter("treatment_cost IS NOT NULL")
    return summarize(
        project(
            with_cost_df, "treatment_arm", "p", "treatment_cost", LABEL, **dimensions
        ),
        ["treatment_arm", *dimensions],
        **_TOTAL_AGGREGATES,
    )


def unpivot_totals_by_subgroup(
    totals_df: DataFrame, dimensions: Mapping[str, str]
) -> DataFrame:
    """Unpivot the dimension columns of the arm totals into ``dimension`` and ``subgroup``."""
    return explode_subgroups(
        totals_df, dimensions, keep=["treatment_arm", *_TOTAL_AGGREGATES]
    )


def _mean_exprs(condition: str = "true") -> dict[str, str]:
    """Build aggregates for patient count, mean p and mean cost over the arm totals matching ``condition``."""
    n, total_p, total_cost = (
        f"sum(IF({condition}, {column}, NULL))"
        for column in ("patients", "total_p", "total_cost")
    )
    return {"n": n, "p": f"{total_p} / {n}", "cost": f"{total_cost} / {n}"}


def summary(
    totals_df: DataFrame,
    wtp_thresholds: Sequence[int] = WILLINGNESS_TO_PAY,
    assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Summarize mean costs, savings and net benefit per willingness to pay, with observed outcome cost as a baseline."""
    means_df = summarize(
        totals_df, [], **_mean_exprs(), rate="try_divide(sum(good), sum(labelled))"
    )
    return project(
        derive_columns(
            means_df.filter("n > 0"),
            wtp=f"explode(array({literal_list(wtp_thresholds)}))",
        ),
        "wtp",
        "n",
        baseline_downstream=assumptions.downstream_cost("rate"),
        mean_expected_downstream=assumptions.downstream_cost(),
        mean_saving=assumptions.potential_saving(),
        total_saving=f"n * {assumptions.potential_saving()}",
        mean_nmb=assumptions.net_benefit(cost="cost", wtp="wtp"),
    )


def icer(
    totals_df: DataFrame,
    group_cols: Sequence[str] = (),
    assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute the incremental cost-effectiveness ratio (cost per QALY gained) for each pair of arms.

    Both arms must have at least ``MIN_ARM_SIZE`` patients in the group. Arm means are not adjusted for case
    mix, so the ratios describe the cohort rather than causal effects.
    """
    arm_means_df = summarize(
        totals_df,
        group_cols,
        **{
            arm: struct(**_mean_exprs(f"treatment_arm = {literal(arm)}"))
            for arm in ARMS
        },
    )
    comparisons_expr = array(
        struct(comparison=literal(f"{a} vs {b}"), a=a, b=b) for a, b in COMPARISONS
    )
    pairs_df = arm_means_df.selectExpr(
        *map(quote, group_cols), f"inline({comparisons_expr})"
    )
    deltas_df = project(
        pairs_df.filter(f"a.n >= {MIN_ARM_SIZE} AND b.n >= {MIN_ARM_SIZE}"),
        *group_cols,
        "comparison",
        n_comparator="a.n",
        n_reference="b.n",
        cost_comparator=f"a.cost + {assumptions.downstream_cost('a.p')}",
        cost_reference=f"b.cost + {assumptions.downstream_cost('b.p')}",
        delta_cost="cost_comparator - cost_reference",
        qaly_comparator=assumptions.qaly("a.p"),
        qaly_reference=assumptions.qaly("b.p"),
        delta_qaly="qaly_comparator - qaly_reference",
    )
    has_qaly_delta = f"abs(delta_qaly) > {number(MIN_QALY_GAIN)}"
    return derive_columns(
        deltas_df,
        icer=f"IF({has_qaly_delta}, delta_cost / delta_qaly, NULL)",
        status=f"IF({has_qaly_delta}, 'ok', 'Dominated/Inf')",
    )


def bootstrap_net_benefit(
    rows: DataFrame,
    wtp_thresholds: Sequence[int] = WILLINGNESS_TO_PAY,
    assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS,
    replicates: int = REPLICATES,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Bootstrap the incremental net benefit for each ``icer`` comparison and willingness to pay.

    Returns the observed value, its confidence interval and the fraction of replicates in which it is
    positive. Resampling is stratified by arm, and the model's probabilities are treated as fixed.
    """
    valid_arms_df = rows.filter(f"treatment_arm IN ({literal_list(ARMS)})")
    resampled_df = resample(
        valid_arms_df,
        ["treatment_arm"],
        "p",
        means={"cost": "treatment_cost"},
        replicates=replicates,
        seed=seed,
    )
    totals_df = derive_columns(
        resampled_df, patients="n", total_p="n * mean", total_cost="n * cost"
    )
    icer_by_wtp_df = derive_columns(
        icer(totals_df, ["replicate"], assumptions),
        wtp=f"explode(array({literal_list(wtp_thresholds)}))",
    )
    return summarize(
        derive_columns(icer_by_wtp_df, figure="wtp * delta_qaly - delta_cost"),
        ["comparison", "wtp", "n_comparator", "n_reference"],
        incremental_nmb=OBSERVED,
        **interval(confidence),
        p_cost_effective=f"count_if(replicate > 0 AND figure > 0) / {replicates}",
    )


def tornado_analysis(
    totals_df: DataFrame,
    assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS,
    scale_observed_costs: bool = False,
) -> DataFrame:
    """Run a one-way sensitivity analysis of mean net benefit, varying each assumption by -50% and +50%.

    Observed treatment costs are used, so list prices have no effect unless ``scale_observed_costs`` is set.
    In that case, each list price scenario scales the observed costs of the corresponding arm.
    """
    arm_spend_exprs = {
        f"treatment_cost_{arm.lower()}": f"sum(IF(treatment_arm = {literal(arm)}, total_cost, 0)) / sum(patients)"
        for arm in ARMS
    }
    means_df = summarize(totals_df, [], **_mean_exprs(), **arm_spend_exprs).filter(
        "n > 0"
    )

    def build_scenario_expr(parameter: str, name: str, factor: float) -> str:
        adjusted = replace(
            assumptions, **{parameter: getattr(assumptions, parameter) * factor}
        )
        return struct(
            parameter=literal(parameter),
            scenario=literal(name),
            parameter_value=number(getattr(adjusted, parameter)),
            change_if_good=number(
                adjusted.outcome_worth(good=True) - assumptions.outcome_worth(good=True)
            ),
            change_if_poor=number(
                adjusted.outcome_worth(good=False)
                - assumptions.outcome_worth(good=False)
            ),
            extra_cost=(
                f"{number(factor - 1)} * {parameter}"
                if scale_observed_costs and parameter in arm_spend_exprs
                else "0D"
            ),
        )

    scenarios_expr = array(
        build_scenario_expr(parameter, *scenario)
        for parameter in TORNADO_PARAMETERS
        for scenario in TORNADO_SCENARIOS
    )
    # Net benefit is linear in each assumption, so the low and high scenarios are symmetric around the base case.
    nmb_change_expr = "(p * change_if_good + (1 - p) * change_if_poor - extra_cost)"
    return project(
        means_df.selectExpr("p", "cost", f"inline({scenarios_expr})"),
        "parameter",
        "scenario",
        "parameter_value",
        nmb=f"{assumptions.net_benefit(cost='cost')} + {nmb_change_expr}",
        nmb_change=nmb_change_expr,
        swing=f"2 * abs({nmb_change_expr})",
    )


def net_benefit_curves(
    totals_df: DataFrame,
    max_wtp: float = 200_000,
    n_points: int = 100,
    assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute each arm's mean net benefit over a willingness-to-pay grid from 0 to ``max_wtp``."""
    valid_arms_df = totals_df.filter(f"treatment_arm IN ({literal_list(ARMS)})")
    means_df = summarize(valid_arms_df, ["treatment_arm"], **_mean_exprs())
    return project(
        derive_columns(means_df, point_no=f"explode(sequence(0, {n_points - 1}))"),
        "treatment_arm",
        "point_no",
        wtp=f"{number(max_wtp)} * point_no / {n_points - 1}",
        mean_nmb=assumptions.net_benefit(cost="cost", wtp="wtp"),
    )


def rank_segments(
    totals_df: DataFrame,
    dimensions: Mapping[str, str],
    assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Rank segments across all dimensions by mean net benefit, highest first."""
    means_df = project(
        summarize(
            unpivot_totals_by_subgroup(totals_df, dimensions),
            ["dimension", "subgroup"],
            **_mean_exprs(),
        ),
        "dimension",
        segment="subgroup",
        n="n",
        mean_p="p",
        mean_nmb=assumptions.net_benefit(cost="cost"),
        total_nmb="n * mean_nmb",
    )
    return derive_columns(
        with_row_number(
            means_df, [], ["-mean_nmb", "dimension", "segment"], "nmb_rank"
        ),
        nmb_rank="int(nmb_rank)",
    )


def spend_per_success(
    rows: DataFrame, group_cols: Sequence[str], label_col: str = LABEL
) -> DataFrame:
    """Compute each group's treatment spend per good outcome. Patients with an unknown outcome count as treated."""
    successes_expr = f"count_if({quote(label_col)} = 1)"
    spend_expr = "coalesce(sum(treatment_cost), 0D)"
    return summarize(
        rows,
        group_cols,
        total_patients="count(*)",
        successes=successes_expr,
        success_pct=f"100 * {successes_expr} / count(*)",
        treatment_spend=spend_expr,
        cost_per_success=f"{spend_expr} / greatest({successes_expr}, 1)",
    )


def compare_risk_guided_spend(
    rows: DataFrame,
    group_cols: Sequence[str],
    threshold: float = DECISION_THRESHOLD,
    assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compare current spend per 100 patients with assigning Enhanced to high-risk patients and Standard to the rest."""
    enhanced_price = number(assumptions.treatment_cost_enhanced)
    standard_price = number(assumptions.treatment_cost_standard)
    group_stats_df = summarize(
        rows,
        group_cols,
        n="count(*)",
        high_risk_share=f"count_if(p < {number(threshold)}) / count(*)",
        current_per_100="100 * avg(treatment_cost)",
    )
    return derive_columns(
        group_stats_df,
        guided_per_100=f"100 * ({enhanced_price} * high_risk_share + {standard_price} * (1 - high_risk_share))",
        savings_per_100="current_per_100 - guided_per_100",
        savings_pct="try_divide(100 * savings_per_100, current_per_100)",
    )


def expected_value_exprs(
    price: str, assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS
) -> dict[str, str]:
    """Build expressions for a row's expected QALYs, expected cost and net benefit at a given treatment price."""
    return {
        "expected_qaly": assumptions.qaly(),
        "expected_cost": f"{price} + {assumptions.downstream_cost()}",
        "nmb": assumptions.net_benefit(cost=price),
    }


def price_sensitivity(
    rows: DataFrame,
    keep: Sequence[str],
    modifiers_pct: Sequence[int] = PRICE_MODIFIERS_PCT,
    assumptions: EconomicAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute each row's expected values for each percentage change in its arm's list price."""
    modifiers_expr = f"explode(array({literal_list(modifiers_pct)}))"
    scenarios_df = derive_columns(
        rows, list_price=assumptions.list_price(), modifier_pct=modifiers_expr
    )
    return project(
        derive_columns(scenarios_df, price="list_price * (1 + modifier_pct / 100)"),
        *keep,
        "modifier_pct",
        "price",
        **expected_value_exprs("price", assumptions),
        nmb_change="list_price - price",
    )
