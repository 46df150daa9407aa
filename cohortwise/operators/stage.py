"""Base class for pipeline stages that are fitted on one DataFrame and applied to others."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators.frames import collect_bounded, melt, summarize
from cohortwise.sources.storage import read_json, write_json


class Stage(ABC):
    """A fitted pipeline stage. Subclasses are dataclasses whose size depends on the columns, not on the row count."""

    @classmethod
    @abstractmethod
    def fit(cls, rows: DataFrame, *args, **options) -> Self:
        """Fit the stage on ``rows``."""

    @abstractmethod
    def transform(self, rows: DataFrame) -> DataFrame:
        """Apply the fitted stage to ``rows``."""

    def save(self, spark: SparkSession, folder: str) -> None:
        write_json(spark, self._document(folder), asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(**read_json(spark, cls._document(folder)))

    @classmethod
    def _document(cls, folder: str) -> str:
        return f"{folder}/{cls.__name__}.json"


class Moments(NamedTuple):
    """Summary statistics of a column's non-null values. A constant column has standard deviations of exactly 0."""

    n: int = 0
    mean: float | None = None
    sample_std: float | None = None
    population_std: float | None = None
    magnitude: float | None = None


def compute_column_moments(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, Moments]:
    is_constant = "min(value) = max(value)"
    summary_df = summarize(
        melt(rows, columns),
        ["feature"],
        n="count(value)",
        mean=f"IF({is_constant}, min(value), avg(value))",
        sample_std=f"IF({is_constant}, 0, 1) * stddev_samp(value)",
        population_std=f"IF({is_constant}, 0D, stddev_samp(value) * sqrt(1 - try_divide(1, count(value))))",
        magnitude="greatest(-min(value), max(value))",
    )
    moments = {
        name: Moments(*values)
        for name, *values in collect_bounded(summary_df, "column summaries")
    }
    return {name: moments.get(name, Moments()) for name in columns}
