"""Two-sample tests that compare a numeric variable between good and poor outcomes.

Each takes one row per observation, with a ``value`` column as produced by ``melt``, and returns one row per
group. Null values and unlabelled rows are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortwise.functions.distributions import f_tail, normal_tail, t_power, t_two_sided
from cohortwise.functions.expressions import number, quote
from cohortwise.operators.frames import (
    broadcast_if_small,
    derive_columns,
    project,
    summarize,
)
from cohortwise.operators.normality import shapiro_wilk
from cohortwise.operators.ordering import ranked_counts
from cohortwise.protocol import ALPHA, KEY, LABEL

# Aggregate over ``ranked_counts``: the number of pairs where the first sample's value is larger. Ties count as half.
MANN_WHITNEY_U_EXPR = "sum(n_a * (cum_b - n_b / 2))"
MEDIUM_EFFECT, LARGE_EFFECT = 0.3, 0.8
_EQUAL_MEANS_TOLERANCE = 1e-12


def _is_good_outcome_expr(label: str) -> str:
    return f"CASE {quote(label)} WHEN 1 THEN true WHEN 0 THEN false END"


def effect_sizes(df: DataFrame, by: Sequence[str], label: str = LABEL) -> DataFrame:
    """Compute each outcome's count, mean and sample standard deviation, and Cohen's d (poor minus good).

    d is null unless both outcomes have at least two values, and 0 if both are constant.
    """
    agg_exprs = {}
    for sample, outcome in (("good", 1), ("poor", 0)):
        value = f"IF({quote(label)} = {outcome}, value, NULL)"
        agg_exprs[f"n_{sample}"] = f"count({value})"
        agg_exprs[f"mean_{sample}"] = f"avg({value})"
        agg_exprs[f"sd_{sample}"] = (
            f"IF(min({value}) = max({value}), 0, 1) * stddev_samp({value})"
        )
    pooled_sum_squares = (
        "(n_good - 1) * sd_good * sd_good + (n_poor - 1) * sd_poor * sd_poor"
    )
    return derive_columns(
        summarize(df, by, **agg_exprs),
        difference=f"IF(abs(mean_poor - mean_good) <= {number(_EQUAL_MEANS_TOLERANCE)}, 0D, mean_poor - mean_good)",
        pooled_sd=f"sqrt(try_divide({pooled_sum_squares}, n_good + n_poor - 2))",
        cohens_d="IF(pooled_sd = 0, 0D, try_divide(difference, pooled_sd))",
    )


def t_tests(df: DataFrame, by: Sequence[str], label: str = LABEL) -> DataFrame:
    """Extend ``effect_sizes`` with d's magnitude and two-sided Student's and Welch's t-tests (good minus poor)."""
    welch_denominator = "try_divide(pow(error_good, 2), n_good - 1) + try_divide(pow(error_poor, 2), n_poor - 1)"
    stats_df = derive_columns(
        effect_sizes(df, by, label),
        magnitude=(
            f"CASE WHEN abs(cohens_d) < {number(MEDIUM_EFFECT)} THEN 'small'"
            f" WHEN abs(cohens_d) < {number(LARGE_EFFECT)} THEN 'medium' WHEN cohens_d IS NOT NULL THEN 'large' END"
        ),
        error_good="try_divide(sd_good * sd_good, n_good)",
        error_poor="try_divide(sd_poor * sd_poor, n_poor)",
        student_t="try_divide(0 - difference, pooled_sd * sqrt(try_divide(1, n_good) + try_divide(1, n_poor)))",
        welch_t="try_divide(0 - difference, sqrt(error_good + error_poor))",
        welch_dof=f"try_divide(pow(error_good + error_poor, 2), {welch_denominator})",
    )
    results_df = derive_columns(
        stats_df,
        student_p=t_two_sided("student_t", "n_good + n_poor - 2"),
        welch_p=t_two_sided("welch_t", "welch_dof"),
    )
    return results_df.drop("error_good", "error_poor")


def with_t_test_power(
    effects_df: DataFrame, alpha: float = ALPHA, equal_groups: bool = True
) -> DataFrame:
    """Add the ``power`` of a two-sided t-test at the observed d, using either equal or actual group sizes."""
    effective_n = (
        "(n_good + n_poor) / 4"
        if equal_groups
        else "try_divide(double(n_good) * n_poor, n_good + n_poor)"
    )
    return derive_columns(
        effects_df,
        power=t_power(f"cohens_d * sqrt({effective_n})", "n_good + n_poor - 2", alpha),
    )


def mann_whitney_from_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run the Mann-Whitney U test on the output of ``ranked_counts``, using the normal approximation.

    Applies tie and continuity corrections. ``u_a`` is the first sample's statistic, and ``p_b_greater`` is
    the one-sided p-value for the alternative that the second sample's values are larger.
    """
    agg_df = summarize(
        counts_df,
        by,
        n_a="sum(n_a)",
        n_b="sum(n_b)",
        mean_a="try_divide(sum(n_a * value), sum(n_a))",
        mean_b="try_divide(sum(n_b * value), sum(n_b))",
        u_a=MANN_WHITNEY_U_EXPR,
        rank_scatter="sum((n_a + n_b) * pow(cum_a + cum_b - (n_a + n_b + total_a + total_b) / 2, 2))",
    )
    stats_df = derive_columns(
        agg_df,
        excess="u_a - n_a / 2 * n_b",
        deviation="nullif(sqrt(try_divide(rank_scatter * n_a * n_b / (n_a + n_b), n_a + n_b - 1)), 0)",
    )
    results_df = derive_columns(
        stats_df,
        p_two_sided=normal_tail("(abs(excess) - 0.5D) / deviation", sides=2),
        p_b_greater=normal_tail("(-excess - 0.5D) / deviation"),
    )
    return results_df.drop("rank_scatter", "excess", "deviation")


def _mann_whitney_by_outcome(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return project(
        mann_whitney_from_counts(counts_df, by),
        *by,
        n_good="n_a",
        n_poor="n_b",
        u_good="IF(n_a > 0 AND n_b > 0, u_a, NULL)",
        p_two_sided="p_two_sided",
        p_poor_greater="p_b_greater",
    )


def mann_whitney(df: DataFrame, by: Sequence[str], label: str = LABEL) -> DataFrame:
    """Run the Mann-Whitney U test between outcomes. ``u_good`` counts pairs where the good-outcome value is larger."""
    return _mann_whitney_by_outcome(
        ranked_counts(df, by, "value", _is_good_outcome_expr(label)), by
    )


def _levene(counts_df: DataFrame, by: Sequence[str], alpha: float) -> DataFrame:
    def median_expr(sample: str) -> str:
        lower, upper = (
            f"min(IF(2 * cum_{sample} {op} total_{sample}, value, NULL))"
            for op in (">=", ">")
        )
        return f"({lower} + {upper}) / 2"

    agg_exprs = {}
    for sample in "ab":
        n = f"n_{sample}"
        abs_dev = f"abs(value - median_{sample})"
        # Absolute deviations are all equal if there is one distinct value, or two that are equally frequent.
        has_variance = f"count_if({n} > 0) > IF(2 * max({n}) = sum({n}), 2, 1)"
        ss_within = (
            f"sum({n} * pow({abs_dev}, 2)) - pow(sum({n} * {abs_dev}), 2) / sum({n})"
        )
        agg_exprs[f"size_{sample}"] = f"sum({n})"
        agg_exprs[f"mean_{sample}"] = f"try_divide(sum({n} * {abs_dev}), sum({n}))"
        agg_exprs[f"scatter_{sample}"] = (
            f"IF({has_variance}, greatest({ss_within}, 0D), 0D)"
        )
    medians_df = broadcast_if_small(
        summarize(counts_df, by, median_a=median_expr("a"), median_b=median_expr("b"))
    )
    ss_between = "pow(mean_a - mean_b, 2) * size_a * size_b / (size_a + size_b)"
    stats_df = project(
        summarize(counts_df.join(medians_df, list(by)), by, **agg_exprs),
        *by,
        n_good="size_a",
        n_poor="size_b",
        f_statistic=f"try_divide({ss_between} * (size_a + size_b - 2), scatter_a + scatter_b)",
    )
    results_df = derive_columns(
        stats_df, p_value=f_tail("f_statistic", "n_good + n_poor - 2")
    )
    return derive_columns(
        results_df, equal_variance=f"(p_value > {number(alpha)}) IS TRUE"
    )


def levene(
    df: DataFrame, by: Sequence[str], label: str = LABEL, alpha: float = ALPHA
) -> DataFrame:
    """Run Levene's test for equal variances, centred on each outcome's exact median."""
    return _levene(
        ranked_counts(df, by, "value", _is_good_outcome_expr(label)), by, alpha
    )


def compare_groups(
    df: DataFrame,
    by: Sequence[str],
    label: str = LABEL,
    key: str = KEY,
    alpha: float = ALPHA,
) -> DataFrame:
    """Select the appropriate ``test`` for each group and return its ``statistic`` and two-sided ``p_value``.

    Uses 'student' if both outcomes pass the normality and equal-variance checks, 'welch' if they pass only the
    normality check, and 'mann_whitney' otherwise. The result also includes these checks and the columns of
    ``t_tests`` and ``mann_whitney``.
    """
    by = list(by)
    df = df.filter(f"{quote(label)} IN (0, 1) AND value IS NOT NULL").dropna(subset=by)
    counts_df = ranked_counts(df, by, "value", _is_good_outcome_expr(label))
    normality_df = summarize(
        shapiro_wilk(df, [*by, label], key, alpha),
        by,
        normality_p_good=f"max(IF({quote(label)} = 1, p_value, NULL))",
        normality_p_poor=f"max(IF({quote(label)} = 0, p_value, NULL))",
        both_normal="count_if(is_normal) = 2",
    )
    levene_df = project(
        _levene(counts_df, by, alpha), *by, "equal_variance", equal_variance_p="p_value"
    )
    mann_whitney_df = _mann_whitney_by_outcome(counts_df, by).drop("n_good", "n_poor")
    return derive_columns(
        t_tests(df, by, label)
        .join(normality_df, by)
        .join(levene_df, by)
        .join(mann_whitney_df, by),
        test="CASE WHEN NOT both_normal THEN 'mann_whitney' WHEN equal_variance THEN 'student' ELSE 'welch' END",
        statistic="CASE test WHEN 'student' THEN student_t WHEN 'welch' THEN welch_t ELSE u_good END",
        p_value="CASE test WHEN 'student' THEN student_p WHEN 'welch' THEN welch_p ELSE p_two_sided END",
    )
