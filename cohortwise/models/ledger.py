"""A persistent table of completed fits, used to resume an interrupted search or cross-validation.

Fits are keyed by a digest of the training data, all model settings and the library version, so changing the cohort,
seed or solver never returns a stale model. Each write goes to its own Parquet directory and becomes visible once
Spark commits it. The ledger is append-only, and multiple jobs can share it.

The boosted models in a search train concurrently and finish at about the same time, so an interruption would lose
nearly all of them. The trees built so far are therefore checkpointed as partial fits.
"""

import hashlib
import io
import json
import time
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, fields
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortwise import __version__
from cohortwise.functions.expressions import literal_list
from cohortwise.models.boosting import GrownTrees
from cohortwise.models.linear import LinearClassifier
from cohortwise.models.network import Network
from cohortwise.models.settings import ModelSettings
from cohortwise.operators.frames import collect_bounded, create_local_table, summarize
from cohortwise.sources.storage import exists

TrainedModel = LinearClassifier | GrownTrees | Network

_MODEL_CLASSES = {
    model_cls.__name__: model_cls
    for model_cls in (LinearClassifier, GrownTrees, Network)
}
_SCHEMA = (
    "fit_key string, input string, fold string, family string, settings string, kind string, parameters binary, "
    "is_partial boolean"
)


class Entry(NamedTuple):
    """Identifies a fit by its ``input`` digest, the ``fold`` that selected the training rows, and its settings."""

    input: str
    fold: str
    family: str
    settings: str

    @classmethod
    def of(cls, input_digest: str, fold: str, settings: ModelSettings) -> Self:
        return cls(input_digest, fold, settings.family, json.dumps(asdict(settings)))

    @property
    def key(self) -> str:
        return hashlib.sha256(json.dumps([__version__, *self]).encode()).hexdigest()


class FitLedger:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def table(self, partial: bool = False) -> DataFrame:
        """Return one row per completed fit, or per checkpoint if ``partial``. ``parameters`` holds a NumPy archive."""
        if exists(self.spark, self.folder):
            df = self.spark.read.schema(_SCHEMA).parquet(
                self.folder, recursiveFileLookup=True
            )
        else:
            df = create_local_table(self.spark, [], _SCHEMA)
        return df.filter("is_partial" if partial else "is_partial IS NOT TRUE").drop(
            "is_partial"
        )

    def find(
        self, entries: Collection[Entry], partial: bool = False
    ) -> dict[Entry, TrainedModel]:
        """Load the completed models for the given entries, or their largest checkpoints if ``partial``."""
        if not entries or not exists(self.spark, self.folder):
            return {}
        by_key = {entry.key: entry for entry in entries}
        matched_df = self.table(partial).filter(f"fit_key IN ({literal_list(by_key)})")
        largest_df = summarize(
            matched_df,
            ["fit_key", "kind"],
            parameters="max_by(parameters, length(parameters))",
        )
        rows = collect_bounded(largest_df, "recorded fits", len(by_key))
        return {
            by_key[row.fit_key]: _deserialize_model(
                _MODEL_CLASSES[row.kind], row.parameters
            )
            for row in rows
        }

    def record(
        self, models: Mapping[Entry, TrainedModel], partial: bool = False
    ) -> None:
        rows = [
            (entry.key, *entry, type(model).__name__, _serialize_model(model), partial)
            for entry, model in models.items()
        ]
        if rows:
            create_local_table(self.spark, rows, _SCHEMA).write.parquet(
                f"{self.folder}/{uuid.uuid4().hex}"
            )


class BufferedModelWriter:
    """Context manager that buffers a run's models and flushes them to the ledger periodically and on exit."""

    def __init__(self, ledger: FitLedger | None, interval_seconds: float):
        self._ledger = ledger
        self._seconds = interval_seconds
        self._recorded_at = time.monotonic()
        self._finished: dict[Entry, TrainedModel] = {}
        self._partial: dict[Entry, TrainedModel] = {}

    def finished(self, entry: Entry, model: TrainedModel) -> None:
        self._finished[entry] = model
        self._partial.pop(entry, None)
        self._record_after(self._seconds)

    def advanced(self, models: Mapping[Entry, TrainedModel]) -> None:
        self._partial |= models
        self._record_after(self._seconds)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._record_after(0)

    def _record_after(self, interval_seconds: float) -> None:
        if self._ledger and time.monotonic() - self._recorded_at >= interval_seconds:
            self._ledger.record(self._finished)
            self._ledger.record(self._partial, partial=True)
            self._finished, self._partial, self._recorded_at = {}, {}, time.monotonic()


def _serialize_model(model: TrainedModel) -> bytes:
    buffer = io.BytesIO()
    np.savez(
        buffer, **{field.name: getattr(model, field.name) for field in fields(model)}
    )
    return buffer.getvalue()


def _deserialize_model(model_cls: type[TrainedModel], payload: bytes) -> TrainedModel:
    arrays = np.load(io.BytesIO(payload))
    return model_cls(
        *(
            arrays[f.name] if f.type is np.ndarray else arrays[f.name].tolist()
            for f in fields(model_cls)
        )
    )
