"""Slow in-memory reference implementations of the statistics and models."""

import math
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pandas as pd

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(400)


def integrate(function, start, stop):
    return (
        function(start + (stop - start) * (_NODES + 1) / 2)
        @ _WEIGHTS
        * (stop - start)
        / 2
    )


def clamp_p_value(p):
    return 0.0 if p < 1e-300 else min(p, 1.0)


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def normal_tail(z):
    return np.vectorize(math.erfc)(z / math.sqrt(2)) / 2


def t_two_sided(t, dof):
    scale = (
        2
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )
    upper_limit = (math.pi / 2 - math.atan(abs(t) / math.sqrt(dof))) ** 0.5
    return clamp_p_value(
        scale * integrate(lambda x: 2 * x * np.sin(x**2) ** (dof - 1), 0, upper_limit)
    )


def chi_square_tail(statistic, dof):
    def density(chi):
        return np.exp(
            (dof - 1) * np.log(chi)
            - chi**2 / 2
            - (dof / 2 - 1) * math.log(2)
            - math.lgamma(dof / 2)
        )

    return (
        clamp_p_value(
            integrate(density, statistic**0.5, statistic**0.5 + dof**0.5 + 12)
        )
        if dof
        else 1.0
    )


def t_power(noncentrality, dof):
    low, critical = 0.0, 100.0
    for _ in range(55):
        middle = (low + critical) / 2
        low, critical = (
            (middle, critical) if t_two_sided(middle, dof) > 0.05 else (low, middle)
        )

    def rejection_density(chi):
        density = np.exp(
            (dof - 1) * np.log(chi)
            - chi**2 / 2
            - (dof / 2 - 1) * math.log(2)
            - math.lgamma(dof / 2)
        )
        limit = critical * chi / dof**0.5
        return density * (
            normal_tail(limit - noncentrality) + normal_tail(limit + noncentrality)
        )

    return integrate(rejection_density, max(dof**0.5 - 9, 0), dof**0.5 + 9)


def chi_square_power(noncentrality):
    critical = NormalDist().inv_cdf(0.975)
    return normal_tail(critical - noncentrality**0.5) + normal_tail(
        critical + noncentrality**0.5
    )


def split_by_outcome(df, feature):
    """Return a feature's non-null values for the good-outcome and poor-outcome groups."""
    return [
        df.loc[df.outcome_binary == outcome, feature].dropna().to_numpy(float)
        for outcome in (1, 0)
    ]


def u_statistic(a, b):
    b = np.sort(b)
    return (np.searchsorted(b, a, "left") + np.searchsorted(b, a, "right")).sum() / 2


def mann_whitney(a, b):
    """Return U for the first sample, the two-sided p-value, and the one-sided p-value for the second being larger."""
    n = len(a) + len(b)
    tie_counts = np.unique(np.concatenate([a, b]), return_counts=True)[1].astype(float)
    u, mean = u_statistic(a, b), len(a) * len(b) / 2
    if len(tie_counts) == 1:
        return u, np.nan, np.nan
    std = math.sqrt(
        mean / 6 * (n + 1 - (tie_counts**3 - tie_counts).sum() / n / (n - 1))
    )
    two_sided = 2 * normal_tail((abs(u - mean) - 0.5) / std)
    return (
        u,
        clamp_p_value(two_sided),
        clamp_p_value(normal_tail((mean - u - 0.5) / std)),
    )


def cohens_d(good, poor):
    if np.ptp(good) == np.ptp(poor) == 0:
        return 0.0
    pooled_var = (len(good) * good.var() + len(poor) * poor.var()) / (
        len(good) + len(poor) - 2
    )
    return (poor.mean() - good.mean()) / pooled_var**0.5


def student_t_test(a, b):
    t = -cohens_d(a, b) / math.sqrt(1 / len(a) + 1 / len(b))
    return t, t_two_sided(t, len(a) + len(b) - 2)


def welch_t_test(a, b):
    sq_se_a = a.var(ddof=1) / len(a)
    sq_se_b = b.var(ddof=1) / len(b)
    dof = (sq_se_a + sq_se_b) ** 2 / (
        sq_se_a**2 / (len(a) - 1) + sq_se_b**2 / (len(b) - 1)
    )
    t = (a.mean() - b.mean()) / math.sqrt(sq_se_a + sq_se_b)
    return t, t_two_sided(t, dof), dof


def levene(a, b):
    t, p = student_t_test(np.abs(a - np.median(a)), np.abs(b - np.median(b)))
    return t * t, p


def shapiro_wilk(values):
    n = len(values)
    if n < 8 or np.ptp(values) == 0:
        return np.nan, np.nan
    scores = np.array(
        [NormalDist().inv_cdf((rank + 0.625) / (n + 0.25)) for rank in range(n)]
    )
    weights = scores / np.linalg.norm(scores)
    weights[-1] += np.polyval(
        [-2.706056, 4.434685, -2.07119, -0.147981, 0.221157, 0], n**-0.5
    )
    weights[-2] += np.polyval(
        [-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], n**-0.5
    )
    weights[:2] = -weights[:-3:-1]
    weights[2:-2] *= math.sqrt(1 - 2 * (weights[:2] ** 2).sum()) / np.linalg.norm(
        weights[2:-2]
    )
    w = np.corrcoef(weights, np.sort(values))[0, 1] ** 2
    if n <= 11:
        z = -math.log(0.459 * n - 2.273 - math.log(1 - w)) - np.polyval(
            [-0.0006714, 0.025054, -0.39978, 0.544], n
        )
        return w, normal_tail(
            z / math.exp(np.polyval([-0.0020322, 0.062767, -0.77857, 1.3822], n))
        )
    z = math.log(1 - w) - np.polyval(
        [0.0038915, -0.083751, -0.31082, -1.5861], math.log(n)
    )
    return w, normal_tail(
        z / math.exp(np.polyval([0.0030302, -0.082676, -0.4803], math.log(n)))
    )


def chi_square(df, feature):
    observed = pd.crosstab(df[feature], df.outcome_binary).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)
    statistic = (
        np.maximum(np.abs(observed - expected) - 0.5 * (dof == 1), 0) ** 2 / expected
    ).sum()
    n = observed.sum()
    p_value = chi_square_tail(statistic, dof)
    return {
        "n": n,
        "dof": dof,
        "chi_square": statistic,
        "p_value": p_value,
        "cramers_v": math.sqrt(statistic / n),
    }


def compare_samples(good, poor):
    """Select a two-sample test by normality and equal variance, and return its name, statistic and p-value."""
    if not (shapiro_wilk(good)[1] > 0.05 and shapiro_wilk(poor)[1] > 0.05):
        return "mann_whitney", *mann_whitney(good, poor)[:2]
    return (
        ("student", *student_t_test(good, poor))
        if levene(good, poor)[1] > 0.05
        else ("welch", *welch_t_test(good, poor)[:2])
    )


def benjamini_hochberg(p_values):
    scaled = p_values * p_values.count() / p_values.rank(method="max")
    return p_values.map(lambda p: min(scaled[p_values >= p].min(), 1))


def mutual_information(values, labels, rng, k=5):
    jittered = values + rng.normal(0, 1e-10 * np.abs(values).mean(), len(values))
    harmonic = np.concatenate([[np.nan, 0], np.cumsum(1 / np.arange(1, len(values)))])
    all_values, total = np.sort(jittered), 0.0
    for label in (0, 1):
        in_class = np.sort(jittered[labels == label])
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(in_class, k, constant_values=np.inf), 2 * k + 1
        )
        radius = np.sort(np.abs(windows - in_class[:, None]))[:, k]
        others = np.sort(jittered[labels != label])
        n_within = (
            k
            + np.searchsorted(others, in_class + radius, "left")
            - np.searchsorted(others, in_class - radius, "right")
        )
        total += (harmonic[n_within] + harmonic[len(in_class)]).sum()
    return harmonic[len(all_values)] + harmonic[k] - total / len(all_values)


def exact_bmi(df):
    return (df.weight_kg / (df.height_cm / 100) ** 2).where(df.height_cm > 0)


def metabolic_score(df):
    criteria = (
        df.sbp >= 130,
        df.dbp >= 85,
        df.hba1c >= 5.7,
        df.ldl >= 130,
        exact_bmi(df).round(2) >= 30,
    )
    return sum(condition.astype(int) for condition in criteria)


def impute_chained_least_squares(values):
    nan_mask = np.isnan(values)
    filled = np.where(nan_mask, np.nanmean(values, axis=0), values)
    for column in list(np.argsort(nan_mask.sum(axis=0), kind="stable")) * 10:
        inputs = np.column_stack(
            [np.delete(filled, column, axis=1), np.ones(len(filled))]
        )
        missing = nan_mask[:, column]
        filled[missing, column] = (
            inputs[missing]
            @ np.linalg.lstsq(inputs[~missing], filled[~missing, column])[0]
        )
    return filled


def isotonic(scores, labels):
    """Return the distinct scores and their fitted rates, using the pool adjacent violators algorithm (PAVA)."""
    grouped = (
        pd.Series(np.asarray(labels)).groupby(np.asarray(scores)).agg(["sum", "size"])
    )
    blocks = []
    for n_positive, n in grouped.to_numpy():
        blocks.append(np.array([n_positive, n, 1]))
        while (
            len(blocks) > 1
            and blocks[-2][0] * blocks[-1][1] > blocks[-1][0] * blocks[-2][1]
        ):
            blocks.append(blocks.pop() + blocks.pop())
    return grouped.index, np.concatenate(
        [np.full(int(width), n_positive / n) for n_positive, n, width in blocks]
    )


def f1(labels, p):
    return (
        2
        * ((labels == 1) & (p >= 0.5)).sum()
        / ((labels == 1).sum() + (p >= 0.5).sum())
    )


def roc_auc(labels, p):
    return (
        u_statistic(p[labels == 1], p[labels == 0])
        / (labels == 1).sum()
        / (labels == 0).sum()
    )


def average_precision(labels, p):
    positives = np.sort(p[labels == 1])
    return np.mean(
        (len(positives) - np.searchsorted(positives, positives))
        / (len(p) - np.searchsorted(np.sort(p), positives))
    )


def term_values(df, terms):
    """Build the design matrix, with one column per non-intercept term in code-point order."""
    df, columns = df.assign(bmi=exact_bmi(df)), {}
    for term in terms.query("kind != 'intercept'").sort_values("term").itertuples():
        values = df[term.input_name]
        values = (
            values
            if term.kind == "number"
            else (values == term.category).astype(float).where(values.notna())
        )
        clamped = values.fillna(term.fill_value).clip(term.low_limit, term.high_limit)
        columns[term.term] = (clamped - term.center) / term.spread
    return pd.DataFrame(columns)


def shapley(values, tree_nodes, order):
    """Compute Shapley values or interaction indices by evaluating every coalition of each tree's terms."""
    attributions = {
        terms: np.zeros(len(values)) for terms in combinations(values.columns, order)
    }
    columns = {name: column.to_numpy() for name, column in values.items()}
    for _, tree in tree_nodes.groupby("tree_no"):
        nodes, split_terms = {node.node_no: node for node in tree.itertuples()}, sorted(
            set(tree.term[~tree.is_leaf])
        )
        coalitions = [
            frozenset(coalition)
            for size in range(len(split_terms) + 1)
            for coalition in combinations(split_terms, size)
        ]
        expectations = {
            coalition: _expected_tree_value(nodes, 1, coalition, columns)
            for coalition in coalitions
        }
        for terms in combinations(split_terms, order):
            for coalition in filter(frozenset(terms).isdisjoint, coalitions):
                weight = 1 / (
                    (len(split_terms) - order + 1)
                    * math.comb(len(split_terms) - order, len(coalition))
                )
                for subset in (
                    subset
                    for size in range(order + 1)
                    for subset in combinations(terms, size)
                ):
                    attributions[terms] += (
                        weight
                        * (-1) ** (order - len(subset))
                        * expectations[coalition.union(subset)]
                    )
    return attributions


def _expected_tree_value(nodes, node_no, coalition, columns):
    node = nodes[node_no]
    if node.is_leaf:
        return node.leaf_value
    left, right = (
        _expected_tree_value(nodes, child, coalition, columns)
        for child in (2 * node_no, 2 * node_no + 1)
    )
    left_weight = (
        columns[node.term] <= node.threshold
        if node.term in coalition
        else nodes[2 * node_no].cover / node.cover
    )
    return left_weight * left + (1 - left_weight) * right
