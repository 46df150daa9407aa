"""Trained models that score raw patient rows, and a versioned store that saves and loads them by name."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from cohortwise.functions.expressions import column_list
from cohortwise.models.examples import Vectors
from cohortwise.models.linear import LinearClassifier
from cohortwise.models.losses import probability
from cohortwise.models.network import Network
from cohortwise.models.preparation import FEATURES_EXPR, Preparation
from cohortwise.models.settings import FAMILIES, ModelSettings
from cohortwise.models.trees import TreeEnsemble
from cohortwise.operators.blocks import to_matrix
from cohortwise.operators.calibration import IsotonicMaps
from cohortwise.operators.frames import derive_columns, project
from cohortwise.protocol import KEY
from cohortwise.session import run_concurrently
from cohortwise.sources.storage import (
    latest_version,
    list_names,
    publish_version,
    read_json,
    write_json,
)
from cohortwise.sources.tables import read_split, table_path

BEST_MODEL_NAME = "best"
_METADATA_FILE = "model.json"

Classifier = LinearClassifier | TreeEnsemble | Network
CLASSIFIER_CLASSES = {
    cls.__name__: cls for cls in (LinearClassifier, TreeEnsemble, Network)
}


def with_log_odds(
    df: DataFrame, classifier: Classifier, output_col: str = "log_odds"
) -> DataFrame:
    """Add the log-odds of a good outcome, computed from the ``features`` column."""
    return _with_prediction(df, classifier.log_odds, output_col)


def score_vectors(
    df: DataFrame, classifier: Classifier, output_col: str = "p"
) -> DataFrame:
    """Add the probability of a good outcome, computed from the ``features`` column."""
    return _with_prediction(
        df, lambda features: probability(classifier.log_odds(features)), output_col
    )


def _with_prediction(
    df: DataFrame, predict: Callable[[np.ndarray], np.ndarray], output_col: str
) -> DataFrame:
    """Apply ``predict`` in an Arrow UDF, as large ensembles and networks would exceed the JVM's codegen size limit."""

    @arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(predict(to_matrix(features)))

    return df.withColumn(output_col, score("features"))


def _with_source_struct(df: DataFrame) -> DataFrame:
    """Copy all columns into a ``_source`` struct to preserve their values through preprocessing."""
    return derive_columns(df, _source=f"struct({column_list(df.columns)})")


@dataclass(frozen=True)
class OutcomeModel:
    """A classifier with the preprocessor and settings it was trained with."""

    preparation: Preparation
    settings: ModelSettings
    classifier: Classifier

    @property
    def base(self) -> Self:
        """The model used for explanations."""
        return self

    @property
    def names(self) -> list[str]:
        return self.preparation.feature_names

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the preprocessed ``features`` vector, leaving all other columns unchanged."""
        return self.preparation.transform(_with_source_struct(df)).selectExpr(
            "_source.*", f"{FEATURES_EXPR} AS features"
        )

    def score(self, df: DataFrame, output_col: str = "p") -> DataFrame:
        """Add the probability of a good outcome.

        Missing values and unseen categories are allowed, and indicators stay sparse.
        """
        classifier = self.classifier
        clean_numbers = self.preparation.number_cleaner()

        @arrow_udf("double")
        def score(numbers: pa.Array, indicators: pa.Array) -> pa.Array:
            return pa.array(
                probability(
                    classifier.margins(
                        Vectors.of(clean_numbers(numbers), to_matrix(indicators))
                    )
                )
            )

        prepared_df = self.preparation.with_raw_numbers(_with_source_struct(df))
        scored_df = prepared_df.select(
            "_source.*", score("numbers", "indicators").alias("_score")
        )
        return scored_df.withColumn(output_col, col("_score")).drop("_score")

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder. To replace a saved model, use a ``ModelStore``."""
        self.preparation.save(spark, f"{folder}/preparation")
        metadata = {
            "family": self.settings.family,
            "settings": asdict(self.settings),
            "feature_names": self.names,
            "classifier": type(self.classifier).__name__,
            "parameters": asdict(self.classifier),
        }
        write_json(spark, f"{folder}/{_METADATA_FILE}", metadata)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        metadata = read_json(spark, f"{folder}/{_METADATA_FILE}")
        return cls(
            Preparation.load(spark, f"{folder}/preparation"),
            FAMILIES[metadata["family"]](**metadata["settings"]),
            CLASSIFIER_CLASSES[metadata["classifier"]](**metadata["parameters"]),
        )


@dataclass(frozen=True)
class CalibratedModel:
    """An ensemble that averages several models, each calibrated by isotonic regression on its held-out rows.

    ``base`` is the single model trained on all rows. The ensemble replaces it for scoring, but explanations use it.
    """

    base: OutcomeModel
    members: Sequence[OutcomeModel]
    maps: IsotonicMaps

    def score(self, df: DataFrame, output_col: str = "p") -> DataFrame:
        df = derive_columns(df, _sum="0D")
        for task_no, member in enumerate(self.members):
            calibrated_df = self.maps.transform(
                derive_columns(member.score(df, "_raw"), task_no=str(task_no)),
                "_raw",
                "_mapped",
            )
            df = derive_columns(calibrated_df, _sum="_sum + _mapped").drop(
                "_raw", "_mapped", "task_no"
            )
        return derive_columns(df, **{output_col: f"_sum / {len(self.members)}"}).drop(
            "_sum"
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        submodels = {"base": self.base} | {
            f"member-{i}": member for i, member in enumerate(self.members)
        }
        writes = [
            partial(model.write, spark, f"{folder}/{name}")
            for name, model in submodels.items()
        ]
        run_concurrently(spark, [*writes, partial(self.maps.save, spark, folder)])
        write_json(
            spark,
            f"{folder}/{_METADATA_FILE}",
            {"calibrated_members": len(self.members)},
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        n_members = read_json(spark, f"{folder}/{_METADATA_FILE}")["calibrated_members"]
        members = [
            OutcomeModel.read(spark, f"{folder}/member-{i}") for i in range(n_members)
        ]
        return cls(
            OutcomeModel.read(spark, f"{folder}/base"),
            members,
            IsotonicMaps.load(spark, folder),
        )


@dataclass(frozen=True)
class ModelStore:
    """Stores models by name, each with the train/test split it was trained on.

    Every save creates a new version that becomes visible only once complete. Until then, the previous one is loaded.
    """

    spark: SparkSession
    folder: str

    def save(
        self,
        name: str,
        model: OutcomeModel | CalibratedModel,
        split_df: DataFrame | None = None,
    ) -> None:
        """Save a model and, if ``split_df`` is given, the ``split_name`` of each of its rows."""

        def write_version(version_path: str) -> None:
            model.write(self.spark, version_path)
            if split_df is not None:
                project(split_df, KEY, "split_name").write.parquet(
                    table_path(version_path, "split_members")
                )

        publish_version(self.spark, f"{self.folder}/{name}", write_version)

    def names(self) -> list[str]:
        all_names = list_names(self.spark, self.folder)
        return [
            name
            for name in all_names
            if latest_version(self.spark, f"{self.folder}/{name}")
        ]

    def load(
        self, name: str = BEST_MODEL_NAME, fallback: str | None = None
    ) -> OutcomeModel | CalibratedModel:
        """Load the named model, or ``fallback`` if it does not exist."""
        version_path = self._version(
            name if fallback is None or name in self.names() else fallback
        )
        is_calibrated = "calibrated_members" in read_json(
            self.spark, f"{version_path}/{_METADATA_FILE}"
        )
        return (CalibratedModel if is_calibrated else OutcomeModel).read(
            self.spark, version_path
        )

    def load_all(self) -> dict[str, OutcomeModel | CalibratedModel]:
        return {name: self.load(name) for name in self.names()}

    def split(self, name: str = BEST_MODEL_NAME) -> DataFrame:
        """Return the train/test split saved with a model."""
        return read_split(self.spark, self._version(name))

    def _version(self, name: str) -> str:
        if version_path := latest_version(self.spark, f"{self.folder}/{name}"):
            return version_path
        raise FileNotFoundError(
            f"No model named {name!r} is saved in {self.folder}. Run the training job first."
        )
