"""Linear outcome models: a classifier over preprocessed vectors, and a scoring model stored as a table of terms."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.clinical import unrounded_bmi
from cohortwise.functions.expressions import array, literal, number, quote, sigmoid
from cohortwise.models.examples import Vectors
from cohortwise.operators.frames import (
    collect_bounded,
    derive_columns,
    create_local_table,
)
from cohortwise.sources.tables import SCHEMAS


@dataclass(frozen=True)
class LinearClassifier:
    weights: list[float]
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept

    def margins(self, vectors: Vectors) -> np.ndarray:
        dense_coefs, sparse_coefs = np.split(
            np.append(self.weights, 0), [vectors.dense.shape[1]]
        )
        return (
            vectors.dense @ dense_coefs
            + (vectors.values * sparse_coefs[vectors.positions]).sum(1)
            + self.intercept
        )


@dataclass(frozen=True)
class LinearTerm:
    """One feature of a linear model with its preprocessing: imputation, clipping, centering and scaling."""

    term: str
    kind: str
    input_name: str
    category: str
    fill_value: float
    low_limit: float
    high_limit: float
    center: float
    spread: float
    coefficient: float

    def value(self, weight: float = 1.0) -> str:
        """Return a SQL expression for the preprocessed value times ``weight``. It never evaluates to null.

        Constant branches are folded here to keep the generated code small enough for the JVM to compile.
        """
        if self.kind == "intercept":
            return number(weight * self.value_of(1.0))
        input_expr = (
            unrounded_bmi() if self.input_name == "bmi" else quote(self.input_name)
        )
        if self.kind == "indicator":
            missing, matched, other = (
                number(weight * self.value_of(x)) for x in (self.fill_value, 1.0, 0.0)
            )
            return f"IF({input_expr} IS NULL, {missing}, IF({input_expr} = {literal(self.category)}, {matched}, {other}))"
        imputed = f"coalesce({input_expr}, {number(self.fill_value)})"
        clipped = f"least(greatest({imputed}, {number(self.low_limit)}), {number(self.high_limit)})"
        scaling = (
            f"/ {number(self.spread)}"
            if weight == 1
            else f"* {number(weight / self.spread)}"
        )
        return f"({clipped} - {number(self.center)}) {scaling}"

    def value_of(self, raw_value: str | float) -> float:
        """Preprocess a single non-null numeric or categorical value."""
        value = (
            float(raw_value == self.category)
            if isinstance(raw_value, str)
            else raw_value
        )
        return (
            min(max(value, self.low_limit), self.high_limit) - self.center
        ) / self.spread


@dataclass(frozen=True)
class LinearScoringModel:
    """A logistic model that scores raw patient rows with native column expressions, in batch or streaming queries.

    ``terms`` are sorted by name in code-point order, and every vector this class produces uses the same order.
    """

    intercept: LinearTerm
    terms: Sequence[LinearTerm]

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        terms = sorted(
            (
                LinearTerm(**row.asDict())
                for row in collect_bounded(table, "model terms")
            ),
            key=lambda t: t.term,
        )
        intercepts = [term for term in terms if term.kind == "intercept"]
        if len(intercepts) != 1:
            raise ValueError(
                "There is no usable saved linear model: its table needs exactly one intercept."
            )
        return cls(intercepts[0], [term for term in terms if term.kind != "intercept"])

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [tuple(asdict(term).values()) for term in (self.intercept, *self.terms)]
        return create_local_table(spark, rows, SCHEMAS["linear_terms"])

    @property
    def base(self) -> Self:
        """The model used to compute explanations."""
        return self

    @property
    def names(self) -> list[str]:
        return [term.term for term in self.terms]

    @property
    def classifier(self) -> LinearClassifier:
        intercept = self.intercept.coefficient * self.intercept.value_of(1.0)
        return LinearClassifier([term.coefficient for term in self.terms], intercept)

    def refitted(self, classifier: LinearClassifier) -> Self:
        """Return a copy with the same preprocessing and the coefficients of ``classifier``."""
        terms = [
            replace(term, coefficient=weight)
            for term, weight in zip(self.terms, classifier.weights, strict=True)
        ]
        intercept = replace(
            self.intercept,
            coefficient=classifier.intercept / self.intercept.value_of(1.0),
        )
        return type(self)(intercept, terms)

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` column with the vector of preprocessed term values."""
        return derive_columns(df, features=array(term.value() for term in self.terms))

    def log_odds(self, terms: Sequence[LinearTerm] | None = None) -> str:
        """Return a SQL expression for the log-odds, or for just the contribution of ``terms`` if given."""
        terms = (self.intercept, *self.terms) if terms is None else terms
        return (
            "("
            + (" + ".join(term.value(term.coefficient) for term in terms) or "0D")
            + ")"
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``p`` column with the predicted probability of a good outcome."""
        # p is never null. Coalesce marks it non-nullable so Spark does not recompute it in pushed-down filters.
        return derive_columns(df, p=f"coalesce({sigmoid(self.log_odds())}, 0.5D)")

    def score_scenarios(
        self, df: DataFrame, scenarios: Sequence[dict[str, str | float]]
    ) -> DataFrame:
        """Add a ``scenario_p`` array with one probability per scenario. All scenarios must override the same inputs."""
        overridden = [term for term in self.terms if term.input_name in scenarios[0]]
        fixed_log_odds = self.log_odds(
            [term for term in (self.intercept, *self.terms) if term not in overridden]
        )

        def compute_offset(scenario: dict[str, str | float]) -> float:
            return sum(
                term.coefficient * term.value_of(scenario[term.input_name])
                for term in overridden
            )

        probabilities = array(
            sigmoid(f"_fixed + {number(compute_offset(scenario))}")
            for scenario in scenarios
        )
        return derive_columns(df, _fixed=fixed_log_odds, scenario_p=probabilities).drop(
            "_fixed"
        )
