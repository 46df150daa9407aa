"""Evaluation metrics for predicted probabilities.

Operators take scored rows, with a non-null probability ``p`` of the good outcome and a label of 0 or 1,
and report per group. The good outcome is the positive class and is predicted at p >= threshold.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortwise.functions.expressions import (
    array,
    literal,
    log_odds_bin,
    number,
    over,
    quote,
    ratio_or_zero,
    struct,
)
from cohortwise.operators.frames import (
    explode_subgroups,
    derive_columns,
    project,
    summarize,
)
from cohortwise.operators.ordering import OrderedRows, ranked_counts
from cohortwise.operators.two_sample import MANN_WHITNEY_U_EXPR
from cohortwise.protocol import DECISION_THRESHOLD, LABEL
from cohortwise.sources.storage import checkpoint

CALIBRATION_BINS = 10
TARGET_F1 = 0.80
ECE_LIMIT = 0.05
BRIER_LIMIT = 0.12
OVERFIT_DROP = 0.05
DISPARITY_GAP = 0.10
FAIRNESS_GAP_PCT = 10
SMALL_SUBGROUP_SIZE = 10
FALSE_POSITIVE_COST = 7000
FALSE_NEGATIVE_COST = 33000

F1_EXPR = ratio_or_zero("2 * tp", "2 * tp + fp + fn")
RATE_EXPRS = {
    "precision": ratio_or_zero("tp", "tp + fp"),
    "recall": ratio_or_zero("tp", "tp + fn"),
    "f1": F1_EXPR,
}
_OVERALL = "Overall"


def confusion_count_exprs(
    threshold: float = DECISION_THRESHOLD, label: str = LABEL
) -> dict[str, str]:
    """Build the aggregate expressions that count true and false negatives and positives."""
    is_positive = f"{quote(label)} = 1"
    is_negative = f"{quote(label)} = 0"
    cutoff = number(threshold)
    return {
        "tn": f"count_if({is_negative} AND p < {cutoff})",
        "fp": f"count_if({is_negative} AND p >= {cutoff})",
        "fn": f"count_if({is_positive} AND p < {cutoff})",
        "tp": f"count_if({is_positive} AND p >= {cutoff})",
    }


def confusion(
    scored_df: DataFrame,
    by: Sequence[str],
    threshold: float = DECISION_THRESHOLD,
    label: str = LABEL,
) -> DataFrame:
    """Compute the confusion matrix with precision, recall and F1. Undefined rates are reported as 0."""
    return derive_columns(
        summarize(
            scored_df, by, n="count(*)", **confusion_count_exprs(threshold, label)
        ),
        **RATE_EXPRS,
    )


def calibration_bin_expr(p: str, n_bins: int = CALIBRATION_BINS) -> str:
    """Build a SQL expression for the 1-based index of a probability's (low, high] bin; 0 falls in the first."""
    nearest_edge = f"rint({p} * {n_bins})"
    return (
        f"greatest(int({nearest_edge}) + IF({p} > {nearest_edge} / {n_bins}, 1, 0), 1)"
    )


def score_counts(
    scored_df: DataFrame, by: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Aggregate to ranked counts per distinct score in one scan, with the positive class as the first sample."""
    return ranked_counts(scored_df, by, "p", f"{quote(label)} = 1", points="1")


def model_metrics(
    scored_df: DataFrame,
    by: Sequence[str],
    threshold: float = DECISION_THRESHOLD,
    label: str = LABEL,
) -> DataFrame:
    """Compute ``confusion`` plus exact ROC AUC, average precision, Brier score and expected calibration error.

    ROC AUC and average precision are null unless both classes are present.
    """
    return metrics_from_counts(score_counts(scored_df, by, label), by, threshold)


def metrics_from_counts(
    counts: DataFrame, by: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute ``model_metrics`` from the output of ``score_counts``."""
    predicted_positive = f"value >= {number(threshold)}"
    tp_at_score = "(total_a - cum_a + n_a)"
    fp_at_score = "(total_b - cum_b + n_b)"
    bins = summarize(
        derive_columns(counts, bin_no=calibration_bin_expr("value")),
        [*by, "bin_no"],
        good="sum(n_a)",
        poor="sum(n_b)",
        good_passing=f"sum(IF({predicted_positive}, n_a, 0))",
        poor_passing=f"sum(IF({predicted_positive}, n_b, 0))",
        ordered_pairs=MANN_WHITNEY_U_EXPR,
        precisions=f"sum(n_a * ({tp_at_score} / ({tp_at_score} + {fp_at_score})))",
        squared_error="sum(n_a * (1 - value) * (1 - value) + n_b * value * value)",
        predicted_good="sum((n_a + n_b) * value)",
    )
    totals = summarize(
        bins,
        by,
        n="sum(good + poor)",
        tn="sum(poor - poor_passing)",
        fp="sum(poor_passing)",
        fn="sum(good - good_passing)",
        tp="sum(good_passing)",
        auc_roc="try_divide(sum(ordered_pairs), double(sum(good)) * sum(poor))",
        auc_pr="IF(sum(poor) > 0, try_divide(sum(precisions), sum(good)), NULL)",
        brier="sum(squared_error) / sum(good + poor)",
        ece="sum(abs(good - predicted_good)) / sum(good + poor)",
    )
    output_cols = [
        *by,
        "n",
        "tn",
        "fp",
        "fn",
        "tp",
        *RATE_EXPRS,
        "auc_roc",
        "auc_pr",
        "brier",
        "ece",
    ]
    return project(derive_columns(totals, **RATE_EXPRS), *output_cols)


def binned_ranking_metrics(
    scored_df: DataFrame,
    by: Sequence[str],
    roc_tolerance: float = 0.001,
    pr_tolerance: float = 0.005,
    label: str = LABEL,
) -> DataFrame:
    """Approximate ROC AUC and average precision with guaranteed error bounds, using a histogram instead of a sort.

    Only the order within each bin is unknown, which bounds the error. Falls back to exact metrics if any
    group's bound exceeds the tolerance.
    """
    is_positive = f"{quote(label)} = 1"
    bins = summarize(
        derive_columns(scored_df, bin=log_odds_bin("p", per_unit=512)),
        [*by, "bin"],
        good=f"count_if({is_positive})",
        poor=f"count_if(NOT {is_positive})",
        mixed="min(p) < max(p)",
    )
    bins = derive_columns(
        OrderedRows.by_value(bins, by, "bin")
        .running_sums(descending=True, good="good", poor="poor")
        .rows,
        best_precision="try_divide(cum_good, cum_good + cum_poor - poor)",
        worst_precision="(cum_good - good + 1) / (cum_good - good + 1 + cum_poor)",
    )
    roc_denominator = "double(sum(good)) * sum(poor)"
    pr_denominator = "sign(sum(poor)) * sum(good)"
    estimates = summarize(
        bins,
        by,
        n="sum(good + poor)",
        n_good="sum(good)",
        auc_roc=f"try_divide(sum(poor * (cum_good - good / 2)), {roc_denominator})",
        auc_pr=f"try_divide(sum(good * (cum_good / (cum_good + cum_poor))), {pr_denominator})",
        roc_bound=f"try_divide(sum(IF(mixed, good / 2 * poor, 0)), {roc_denominator})",
        pr_bound=f"try_divide(sum(IF(mixed, good * (best_precision - worst_precision), 0)), {pr_denominator})",
    )
    estimates = checkpoint(estimates)
    if not estimates.filter(
        f"roc_bound > {number(roc_tolerance)} OR pr_bound > {number(pr_tolerance)}"
    ).isEmpty():
        estimates = derive_columns(
            model_metrics(scored_df, by, label=label), n_good="tp + fn"
        )
    return project(estimates, *by, "n", "n_good", "auc_roc", "auc_pr")


def leaderboard(
    scored_df: DataFrame, model: str = "model_name", label: str = LABEL
) -> DataFrame:
    """Compute metrics and pass/fail flags per model, and mark the best by F1, breaking ties by name."""
    return derive_columns(
        model_metrics(scored_df, [model], label=label).drop("tn", "fp", "fn", "tp"),
        meets_target=f"f1 >= {number(TARGET_F1)}",
        well_calibrated=f"ece < {number(ECE_LIMIT)}",
        is_best=f"row_number() {over(order=f'f1 DESC, {quote(model)}')} = 1",
    )


def roc_curve(scored_df: DataFrame, by: Sequence[str], label: str = LABEL) -> DataFrame:
    """Compute the ROC curve: the origin as point 0, then one point per distinct score in descending order."""
    return roc_curve_from_counts(score_counts(scored_df, by, label), by)


def roc_curve_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``roc_curve`` from the output of ``score_counts``."""
    point = struct(
        point_no="total_points - cum_points + 1",
        threshold="value",
        fpr="(total_b - cum_b + n_b) / total_b",
        tpr="(total_a - cum_a + n_a) / total_a",
    )
    origin = struct(point_no="0L", threshold="double(NULL)", fpr="0D", tpr="0D")
    points = f"IF(cum_points = total_points, array({origin}, {point}), array({point}))"
    return counts.filter("total_a > 0 AND total_b > 0").selectExpr(
        *map(quote, by), f"inline({points})"
    )


def calibration_curve(
    scored_df: DataFrame,
    by: Sequence[str],
    n_bins: int = CALIBRATION_BINS,
    label: str = LABEL,
) -> DataFrame:
    """Compute the mean predicted probability and the observed positive rate in each non-empty bin."""
    return summarize(
        derive_columns(scored_df, bin_no=calibration_bin_expr("p", n_bins)),
        [*by, "bin_no"],
        n="count(*)",
        share=f"count(*) / sum(count(*)) {over(by)}",
        mean_p="avg(p)",
        observed_rate=f"avg({quote(label)})",
    )


def classification_report(confusion_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall and F1, with macro and weighted averages, from ``confusion`` output."""
    negative_rates = {
        "precision": ratio_or_zero("tn", "tn + fn"),
        "recall": ratio_or_zero("tn", "tn + fp"),
        "f1": ratio_or_zero("2 * tn", "2 * tn + fp + fn"),
    }
    report_rows = {
        "Poor": ("tn + fp", negative_rates),
        "Good": ("tp + fn", RATE_EXPRS),
        "macro avg": (
            "n",
            {name: f"({negative_rates[name]} + {name}) / 2" for name in RATE_EXPRS},
        ),
        "weighted avg": (
            "n",
            {
                name: f"((tn + fp) * {negative_rates[name]} + (tp + fn) * {name}) / n"
                for name in RATE_EXPRS
            },
        ),
    }
    report_expr = array(
        struct(
            row_name=literal(name), support=support, **rates, accuracy="(tp + tn) / n"
        )
        for name, (support, rates) in report_rows.items()
    )
    return confusion_df.filter("n > 0").selectExpr(
        *map(quote, by), f"inline({report_expr})"
    )


def threshold_costs(
    scored_df: DataFrame,
    by: Sequence[str],
    false_positive_cost: int = FALSE_POSITIVE_COST,
    false_negative_cost: int = FALSE_NEGATIVE_COST,
    label: str = LABEL,
) -> DataFrame:
    """Compute misclassification counts and cost at each ``threshold_pct`` from 1 to 99.

    ``is_best`` marks the minimum-cost threshold, with ties going to the lowest. Rows are aggregated once by
    the highest threshold they meet, and every threshold is evaluated from those counts.
    """
    nearest_pct = "rint(p * 100)"
    counts = summarize(
        derive_columns(
            scored_df,
            passed_pct=f"int({nearest_pct}) - IF(p < {nearest_pct} / 100, 1, 0)",
        ),
        [*by, "passed_pct"],
        good=f"count_if({quote(label)} = 1)",
        poor=f"count_if({quote(label)} = 0)",
    )
    confusion_df = summarize(
        derive_columns(counts, threshold_pct="explode(sequence(1, 99))"),
        [*by, "threshold_pct"],
        n="sum(good + poor)",
        tp="sum(IF(passed_pct >= threshold_pct, good, 0))",
        fp="sum(IF(passed_pct >= threshold_pct, poor, 0))",
        fn="sum(IF(passed_pct < threshold_pct, good, 0))",
    )
    cost_expr = (
        f"{literal(false_positive_cost)} * fp + {literal(false_negative_cost)} * fn"
    )
    return derive_columns(
        confusion_df,
        cost=cost_expr,
        is_best=f"row_number() {over(by, f'{cost_expr}, threshold_pct')} = 1",
    )


def _explode_scored_subgroups(
    scored_df: DataFrame, by: Sequence[str], dimensions: Mapping[str, str], label: str
) -> DataFrame:
    return explode_subgroups(
        scored_df, {_OVERALL: "'All'", **dimensions}, keep=[*by, "p", label]
    )


def metrics_by_subgroup(
    scored_df: DataFrame,
    by: Sequence[str],
    dimensions: Mapping[str, str],
    threshold: float = DECISION_THRESHOLD,
    more_than: int = SMALL_SUBGROUP_SIZE,
    label: str = LABEL,
) -> DataFrame:
    """Compute ``model_metrics`` for a few fixed subgroups, with the ``f1_gap`` to overall F1 and a disparity flag."""
    exploded_df = _explode_scored_subgroups(scored_df, by, dimensions, label)
    gaps = derive_columns(
        model_metrics(exploded_df, [*by, "dimension", "subgroup"], threshold, label),
        f1_gap=f"max(IF(dimension = '{_OVERALL}', f1, NULL)) {over(by)} - f1",
        disparity=f"f1_gap > {number(DISPARITY_GAP)}",
    )
    return gaps.filter(f"dimension != '{_OVERALL}' AND n > {more_than}")


def metrics_by_unit(
    scored_df: DataFrame,
    by: Sequence[str],
    unit_col: str,
    more_than: int = SMALL_SUBGROUP_SIZE,
    label: str = LABEL,
) -> DataFrame:
    """Like ``metrics_by_subgroup``, for high-cardinality units such as sites. Null units affect overall F1 only."""
    unit_metrics = model_metrics(scored_df, [*by, unit_col], label=label)
    overall_df = summarize(
        unit_metrics,
        by,
        overall_f1=ratio_or_zero("2 * sum(tp)", "sum(2 * tp + fp + fn)"),
    )
    eligible_df = unit_metrics.filter(
        f"{quote(unit_col)} IS NOT NULL AND n > {more_than}"
    ).join(overall_df, list(by))
    return derive_columns(
        eligible_df,
        f1_gap="overall_f1 - f1",
        disparity=f"f1_gap > {number(DISPARITY_GAP)}",
    ).drop("overall_f1")


def fairness_gaps(subgroup_metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each dimension's subgroup F1 range, which fails above ``FAIRNESS_GAP_PCT`` percent of the best F1."""
    gaps = summarize(
        subgroup_metrics,
        [*by, "dimension"],
        n_groups="int(count(*))",
        min_f1="min(f1)",
        max_f1="max(f1)",
        gap_pct=ratio_or_zero("100 * (max(f1) - min(f1))", "max(f1)"),
    )
    return derive_columns(
        gaps.filter("n_groups >= 2"), passed=f"gap_pct <= {FAIRNESS_GAP_PCT}"
    )


def fairness_at_best_threshold(
    scored_df: DataFrame,
    by: Sequence[str],
    dimensions: Mapping[str, str],
    more_than: int = SMALL_SUBGROUP_SIZE,
    label: str = LABEL,
) -> DataFrame:
    """Compute ``fairness_gaps`` at each group's cost-optimal ``threshold``, which is found in the same pass."""
    costs = threshold_costs(
        _explode_scored_subgroups(scored_df, by, dimensions, label),
        [*by, "dimension", "subgroup"],
        label=label,
    )
    costs = derive_columns(
        costs,
        chosen_pct=f"max(IF(dimension = '{_OVERALL}' AND is_best, threshold_pct, NULL)) {over(by)}",
        threshold="threshold_pct / 100",
        f1=F1_EXPR,
    )
    subgroup_metrics = costs.filter(
        f"threshold_pct = chosen_pct AND dimension != '{_OVERALL}' AND n > {more_than}"
    )
    return fairness_gaps(subgroup_metrics, [*by, "threshold"])


def overfit_gaps(
    metrics: DataFrame, by: Sequence[str], allowed_drop: float = OVERFIT_DROP
) -> DataFrame:
    """Pivot ``model_metrics`` on ``split_name`` and flag a train-to-test F1 drop above ``allowed_drop``."""
    agg_exprs = {}
    for name, metric in (("f1", "f1"), ("auc", "auc_roc")):
        train, test = (
            f"max(IF(split_name = '{split}', {metric}, NULL))"
            for split in ("train", "test")
        )
        agg_exprs |= {
            f"train_{name}": train,
            f"test_{name}": test,
            f"{name}_drop": f"{train} - {test}",
        }
    return derive_columns(
        summarize(metrics, by, **agg_exprs), overfit=f"f1_drop > {number(allowed_drop)}"
    )


def decision_label_expr(p: str = "p", threshold: float = DECISION_THRESHOLD) -> str:
    return f"IF({p} >= {number(threshold)}, 'Good Outcome', 'Poor Outcome')"


def predicted_class_expr(p: str = "p", threshold: float = DECISION_THRESHOLD) -> str:
    return f"int({p} >= {number(threshold)})"
