"""``pyspark.ml`` wrappers for the outcome models, for use in a ``Pipeline`` or a ``CrossValidator``."""

from collections.abc import Iterator, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from cohortwise.models.outcome_model import OutcomeModel
from cohortwise.models.settings import FAMILIES, Logistic
from cohortwise.models.stored_cohort import FitSpec
from cohortwise.models.training_sets import TrainingTask, TrainingSets
from cohortwise.operators.frames import derive_columns
from cohortwise.operators.metrics import predicted_class_expr
from cohortwise.protocol import SEED

_FIT_ALL_ROWS = FitSpec(learns="true")


class OutcomeClassifierModel(Model, MLReadable, MLWritable):
    """Adds ``p`` (the probability of a good outcome) and ``prediction`` columns to raw patient rows."""

    def __init__(self, model: OutcomeModel):
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return derive_columns(
            self.model.score(dataset), prediction=f"double({predicted_class_expr()})"
        )

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.model.write(self.sparkSession, path)


class _Reader(MLReader):
    def load(self, path: str) -> OutcomeClassifierModel:
        return OutcomeClassifierModel(OutcomeModel.read(self.sparkSession, path))


class OutcomeClassifier(
    Estimator, HasSeed, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits preprocessing, optional oversampling and a classifier of the chosen family together on raw patient rows."""

    family = Param(
        Params._dummy(),
        "family",
        f"one of {', '.join(FAMILIES)}",
        TypeConverters.toString,
    )
    settings = Param(
        Params._dummy(),
        "settings",
        "the family's settings that differ from its defaults, by name",
    )
    oversample = Param(
        Params._dummy(),
        "oversample",
        "whether to balance the outcomes",
        TypeConverters.toBoolean,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            family=Logistic.family, settings={}, oversample=True, seed=SEED
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> OutcomeClassifierModel:
        return next(self.fitMultiple(dataset, [{}]))[1]

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, Model]]:
        """Fit one model per param map.

        Models with the same ``oversample`` and ``seed`` share preprocessing and are trained together.
        """
        task_groups: dict[tuple[bool, int], dict[int, TrainingTask]] = {}
        for index, overrides in enumerate(paramMaps):
            param_map = self.extractParamMap(overrides)
            task = TrainingTask(
                _FIT_ALL_ROWS,
                FAMILIES[param_map[self.family]](**param_map[self.settings]),
            )
            task_groups.setdefault(
                (param_map[self.oversample], param_map[self.seed]), {}
            )[index] = task
        models = []
        for (oversample, seed), tasks in task_groups.items():
            training_sets = TrainingSets(dataset, [_FIT_ALL_ROWS], oversample, seed)
            training_sets.train(list(tasks.values()))
            models += [
                (index, OutcomeClassifierModel(training_sets.model(task)))
                for index, task in tasks.items()
            ]
        return iter(models)
