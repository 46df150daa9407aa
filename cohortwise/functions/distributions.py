"""SQL expressions for tail probabilities, quantiles and statistical power.

Spark SQL has no built-in special functions, so these call the Apache Commons Math library bundled with
Spark. They run in the JVM and are intended for aggregated rows. Null arguments propagate to the result.
"""

import math
from statistics import NormalDist

from cohortwise.functions.expressions import number, struct

MIN_PROBABILITY = 1e-300
# Above this many degrees of freedom the incomplete beta function loses precision, and t is effectively normal.
_NORMAL_APPROX_THRESHOLD = 1e8


def _call_special_function(function: str, *args: str) -> str:
    class_name, method = function.split(".")
    args_sql = ", ".join(f"double({arg})" for arg in args)
    return f"double(reflect('org.apache.commons.math3.special.{class_name}', '{method}', {args_sql}))"


def _let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``. Return null if ``value`` is null."""
    return f"transform(array({value}), {name} -> IF({name} IS NULL, NULL, {body}))[0]"


def _clamp_p_value(probability: str) -> str:
    return _let(
        "_p", probability, f"IF(_p < {number(MIN_PROBABILITY)}, 0D, least(_p, 1D))"
    )


def normal_tail(z: str, sides: int = 1) -> str:
    """Return P(Z > z) for a standard normal Z. With ``sides=2`` it is doubled and capped at 1."""
    return _clamp_p_value(
        _let(
            "_z",
            z,
            f"{sides} * {_call_special_function('Erf.erfc', '_z / sqrt(2)')} / 2",
        )
    )


def normal_quantile(probability: str) -> str:
    """Return the standard normal quantile. ``probability`` must not be null."""
    return f"(sqrt(2) * {_call_special_function('Erf.erfInv', f'2 * ({probability}) - 1')})"


def chi_square_tail(statistic: str, dof: str) -> str:
    """Return the chi-square upper tail probability, or 1 for zero degrees of freedom."""
    tail = _call_special_function("Gamma.regularizedGammaQ", f"({dof}) / 2", "_x / 2")
    return _clamp_p_value(_let("_x", statistic, f"IF(({dof}) > 0, {tail}, 1D)"))


def f_tail(statistic: str, dof: str) -> str:
    """Return the upper tail probability of the F distribution with 1 and ``dof`` degrees of freedom."""
    cdf = _call_special_function(
        "Beta.regularizedBeta", "_f / (_v + _f)", "0.5", "_v / 2"
    )
    sf = _call_special_function(
        "Beta.regularizedBeta", "_v / (_v + _f)", "_v / 2", "0.5"
    )
    normal_approx = _call_special_function(
        "Erf.erfc", "sqrt((_v - 0.5D) * log1p(_f / _v) / 2)"
    )
    tail = f"CASE WHEN _v > {number(_NORMAL_APPROX_THRESHOLD)} THEN {normal_approx} WHEN _f < 1 THEN 1 - {cdf} ELSE {sf} END"
    return _clamp_p_value(_let("_f", statistic, _let("_v", f"double({dof})", tail)))


def t_two_sided(statistic: str, dof: str) -> str:
    """Return the two-sided p-value P(|T| > |statistic|) for Student's t."""
    return f_tail(f"pow({statistic}, 2)", dof)


def kolmogorov_tail(statistic: str) -> str:
    """Return the upper tail probability of the limiting Kolmogorov distribution, using the faster-converging series."""
    small_x_series = " + ".join(
        f"exp({number(-((k * math.pi) ** 2) / 8)} / (_x * _x))" for k in (1, 3, 5, 7)
    )
    large_x_series = " + ".join(
        f"{number(2 * (-1) ** (k - 1))} * exp({-2 * k * k} * _x * _x)"
        for k in range(1, 6)
    )
    tail = f"CASE WHEN _x < 0.1D THEN 1D WHEN _x < 1 THEN 1 - sqrt(2 * pi()) / _x * ({small_x_series}) ELSE {large_x_series} END"
    return _clamp_p_value(_let("_x", statistic, tail))


def chi_square_power(noncentrality: str, alpha: float, dof: str | None = None) -> str:
    """Return the power of a chi-square test.

    The default is one degree of freedom, which has a closed form. If ``dof`` is given, the power is computed as a
    Poisson mixture of central chi-square tail probabilities.
    """
    if dof is None:
        critical_value = number(NormalDist().inv_cdf(1 - alpha / 2))
        tails = f"{normal_tail(f'{critical_value} - _shift')} + {normal_tail(f'{critical_value} + _shift')}"
        return _let("_shift", f"sqrt({noncentrality})", tails)
    weight = (
        f"exp(_j * ln(_h) - _h - {_call_special_function('Gamma.logGamma', '_j + 1')})"
    )
    term = f"{weight} * {chi_square_tail('_c', f'{dof} + 2 * _j')}"
    mixture = f"aggregate(sequence(0, int(_h + 10 * sqrt(_h)) + 30), 0D, (_sum, _j) -> _sum + {term})"
    power = _let(
        "_c",
        chi_square_critical(dof, alpha),
        f"IF(sqrt(2 * _h) > sqrt(_c) + 9, 1D, {mixture})",
    )
    return _let("_h", f"({noncentrality}) / 2 + {number(MIN_PROBABILITY)}", power)


def chi_square_critical(dof: str, alpha: float) -> str:
    """Find the critical value of the chi-square distribution by bisection."""
    midpoint = f"_low + (2 * ({dof}) + 200) / pow(2, _i)"
    step = f"IF({chi_square_tail(midpoint, dof)} > {number(alpha)}, {midpoint}, _low)"
    return f"aggregate(sequence(1, 55), 0D, (_low, _i) -> {step})"


def t_critical(dof: str, alpha: float) -> str:
    """Find the two-sided critical value of Student's t by Newton's method, starting from a normal approximation."""
    z = NormalDist().inv_cdf(1 - alpha / 2)
    log_beta = _call_special_function("Beta.logBeta", "_dof / 2", "0.5")
    density = f"exp(-{log_beta} - (_dof + 1) / 2 * log1p(_t * _t / _dof)) / sqrt(_dof)"
    step = f"_t + ({t_two_sided('_t', '_dof')} - {number(alpha)}) / (2 * {density})"
    initial_guess = f"{number(z)} + {number((z**3 + z) / 4)} / _dof"
    return _let(
        "_dof",
        f"double({dof})",
        f"aggregate(sequence(1, 12), {initial_guess}, (_t, _i) -> {step})",
    )


def t_power(noncentrality: str, dof: str, alpha: float) -> str:
    """Return the power of a two-sided t-test, including both rejection tails of the noncentral t distribution.

    The acceptance probability is a Poisson mixture of incomplete beta values, which are computed by
    recurrence (Lenth 1989, Algorithm AS 243).
    """
    log_beta = _call_special_function("Beta.logBeta", "0.5", "_b")
    initial_state = struct(
        log_weight="-_h",
        beta=number(1 - alpha),
        fall=f"2 * exp(ln(_y) / 2 + _b * log1p(-_y) - {log_beta})",
        accepted="0D",
    )
    next_state = struct(
        log_weight="_s.log_weight + ln(_h / (_j + 1))",
        beta="_s.beta - _s.fall",
        fall="_s.fall * _y * (_j + 0.5D + _b) / (_j + 1.5D)",
        accepted="_s.accepted + exp(_s.log_weight) * greatest(_s.beta, 0D)",
    )
    term_indices = "sequence(0, int(least(_h + 10 * sqrt(_h), 60 / (1 - _y))) + 60)"
    power = f"aggregate({term_indices}, {initial_state}, (_s, _j) -> {next_state}, _s -> 1 - _s.accepted)"
    power = _let(
        "_y", f"1 / (1 + 2 * _b / pow({t_critical('2 * _b', alpha)}, 2))", power
    )
    power = _let("_b", f"({dof}) / 2", power)
    return _let("_h", f"pow({noncentrality}, 2) / 2 + {number(MIN_PROBABILITY)}", power)
