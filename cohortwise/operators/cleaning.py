"""Clipping, simple imputation and scaling. Fitted stages are applied as column expressions, with no shuffle."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from cohortwise.functions.expressions import clamp, count_true, literal, number, quote
from cohortwise.operators.frames import collect_bounded, derive_columns, melt, summarize
from cohortwise.operators.ordering import top_k
from cohortwise.operators.quantiles import exact_quantiles
from cohortwise.operators.stage import Moments, Stage, compute_column_moments
from cohortwise.protocol import PLAUSIBLE_RANGES

WINSOR_QUANTILES = (0.01, 0.99)

Ranges = Mapping[str, tuple[float, float]]


def clip(rows: DataFrame, ranges: Ranges = PLAUSIBLE_RANGES) -> DataFrame:
    """Clip columns to fixed ranges and record the number of clipped values per row in ``n_clipped``."""
    bounds = {
        name: (literal(low), literal(high)) for name, (low, high) in ranges.items()
    }
    n_clipped = count_true(
        f"{quote(name)} NOT BETWEEN {low} AND {high}"
        for name, (low, high) in bounds.items()
    )
    return derive_columns(
        rows,
        n_clipped=n_clipped,
        **{name: clamp(quote(name), *pair) for name, pair in bounds.items()},
    )


def _compute_quantiles(
    rows: DataFrame, columns: Sequence[str], *probabilities: float, **options: int
) -> dict[str, list[float | None]]:
    quantiles = exact_quantiles(
        melt(rows, columns), ["feature"], "value", probabilities, **options
    )
    return {
        name: quantiles.get((name,), [None] * len(probabilities)) for name in columns
    }


@dataclass(frozen=True)
class MedianModeImputer(Stage):
    """Imputes numeric columns with their exact median and categorical columns with their mode.

    Ties for the mode go to the first value in code-point order. ``n_filled`` counts the imputed values per row.
    """

    medians: dict[str, float | None]
    modes: dict[str, str | None]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        numbers: Sequence[str] = (),
        categories: Sequence[str] = (),
    ) -> Self:
        medians = (
            _compute_quantiles(rows, numbers, 0.5, per_octave=1024) if numbers else {}
        )
        modes = cls._modes(rows, categories) if categories else {}
        return cls(
            {name: median for name, (median,) in medians.items()},
            dict.fromkeys(categories) | modes,
        )

    @staticmethod
    def _modes(rows: DataFrame, categories: Sequence[str]) -> dict[str, str]:
        values_df = melt(rows, categories, kind="string").filter("value IS NOT NULL")
        modes_df = top_k(
            summarize(values_df, ["feature", "value"], n="count(*)"),
            ["feature"],
            "n DESC, value",
            1,
            "place",
        )
        return {row.feature: row.value for row in collect_bounded(modes_df, "modes")}

    def transform(self, rows: DataFrame) -> DataFrame:
        fill_values = {name: number(median) for name, median in self.medians.items()}
        fill_values |= {name: literal(mode) for name, mode in self.modes.items()}
        return derive_columns(
            rows,
            n_filled=count_true(
                f"{quote(name)} IS NULL AND {value} IS NOT NULL"
                for name, value in fill_values.items()
            ),
            **{
                name: f"coalesce({quote(name)}, {value})"
                for name, value in fill_values.items()
            },
        )


@dataclass(frozen=True)
class Winsorizer(Stage):
    """Clips columns to quantile bounds. Columns that had no values at fit time are not clipped."""

    limits: dict[str, list[float | None]]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        lower: float = WINSOR_QUANTILES[0],
        upper: float = WINSOR_QUANTILES[1],
    ) -> Self:
        return cls(_compute_quantiles(rows, columns, lower, upper))

    def transform(self, rows: DataFrame) -> DataFrame:
        return derive_columns(
            rows,
            **{
                name: clamp(quote(name), *map(number, bounds))
                for name, bounds in self.limits.items()
            },
        )


@dataclass(frozen=True)
class Standardizer(Stage):
    """Mean-centres columns and scales them by their population standard deviation, or by 1 if they are constant."""

    means: dict[str, float | None]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> Self:
        return cls.from_moments(compute_column_moments(rows, columns))

    @classmethod
    def from_moments(cls, moments: Mapping[str, Moments]) -> Self:
        return cls(
            {name: stats.mean for name, stats in moments.items()},
            {name: stats.population_std or 1.0 for name, stats in moments.items()},
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        def standardize(name: str) -> str:
            return f"({quote(name)} - {number(self.means[name])}) / {number(self.deviations[name])}"

        return derive_columns(rows, **{name: standardize(name) for name in self.means})
