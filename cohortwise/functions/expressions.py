"""General-purpose SQL expressions: literals, rounding, clamping, lookups, seeded draws and dates."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from numbers import Integral

Scalar = str | int | float | bool | None


def quote(name: str) -> str:
    """A column name, safe to place in an expression."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    return ", ".join(map(quote, names))


def number(value: float | None) -> str:
    """A double literal that keeps every bit. A bare ``0.1`` would be a decimal."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    if not math.isfinite(value):
        return f"double('{value}')"
    return f"({float(value)!r}D)"


def literal(value: Scalar) -> str:
    """A literal of the value's own type. Text may hold any character."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + re.sub(r"['\\$]", lambda found: f"\\u{ord(found[0]):04x}", value)
            + "'"
        )
    if isinstance(value, Integral):
        return f"({value})"
    return number(value)


def literal_list(values: Iterable[Scalar]) -> str:
    return ", ".join(map(literal, values))


def number_array(values: Iterable[float]) -> str:
    """A long, non-empty array of doubles, written as one constant so that planning stays fast."""
    return f"CAST(split('{','.join(repr(float(value)) for value in values)}', ',') AS ARRAY<DOUBLE>)"


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct(**fields: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def lookup(key: str, values: Mapping[Scalar, Scalar], default: Scalar = None) -> str:
    """The value listed for ``key``, matched exactly, or else ``default``."""
    cases = " ".join(
        f"WHEN {literal(match)} THEN {literal(value)}"
        for match, value in values.items()
    )
    return (
        f"CASE {key} {cases} ELSE {literal(default)} END"
        if values
        else literal(default)
    )


def null_unless_in(value: str, allowed: Iterable[Scalar]) -> str:
    """The value if it is one of ``allowed``, or else null."""
    return f"IF({value} IN ({literal_list(allowed)}), {value}, NULL)"


def rounded(value: str, decimals: int) -> str:
    """Round half to even in doubles, as NumPy does. ``round`` and ``bround`` go through decimals."""
    scale = number(10**decimals)
    return f"(rint(({value}) * {scale}) / {scale})"


def clamp(value: str, low: str, high: str) -> str:
    """Hold a value within limits. A null value stays null, and a null limit holds nothing back."""
    return f"IF({value} IS NULL, NULL, least(greatest({value}, {low}), {high}))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def count_true(conditions: Iterable[str]) -> str:
    """How many of the conditions hold. One that is null does not."""
    return "(" + " + ".join(f"IF({condition}, 1, 0)" for condition in conditions) + ")"


def polynomial(value: str, coefficients: Sequence[float]) -> str:
    """A polynomial in ``value``, with coefficients from the constant term up."""
    first, *rest = coefficients
    return (
        f"({number(first)} + {value} * {polynomial(value, rest)})"
        if rest
        else number(first)
    )


def sigmoid(log_odds: str) -> str:
    return f"(1 / (1 + exp(-({log_odds}))))"


def log_odds_bin(p: str, per_unit: int) -> str:
    """A probability's bin on the log-odds scale, which stays fine where scores pile up near 0 or 1."""
    log_odds = f"CASE WHEN {p} < 1e-17D THEN -40 WHEN {p} >= 1 THEN 40 ELSE ln({p} / (1 - {p})) END"
    return f"floor({log_odds} * {per_unit})"


def bucketize(value: str, cuts: Sequence[float]) -> str:
    """How many of the sorted ``cuts`` are at or below the value, found by binary search."""
    if not cuts:
        return "0"
    steps = array(str(1 << bit) for bit in reversed(range(len(cuts).bit_length())))
    probe = f"get({number_array(cuts)}, found + step - 1)"
    return f"aggregate({steps}, 0, (found, step) -> IF({probe} <= {value}, found + step, found))"


def uniform(seed: int, purpose: str, *keys: str) -> str:
    """A draw from [0, 1) fixed by the seed and the keys, so retries and repartitioning cannot change it."""
    bits = f"shiftrightunsigned(xxhash64({seed}L, {literal(purpose)}, {', '.join(keys)}), 11)"
    return f"({bits} / {number(2**53)})"


def utc_date(instant: str) -> str:
    """The UTC date of an instant, whatever the session's time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({instant}) / 86400)))"


def week_start(date: str) -> str:
    """The Monday on or before a date."""
    return f"date_sub({date}, weekday({date}))"


def over(by: Sequence[str] = (), order: str = "", frame: str = "") -> str:
    """A window clause."""
    partition = f"PARTITION BY {column_list(by)}" if by else ""
    return f"OVER ({partition} {'ORDER BY ' + order if order else ''} {frame})"
