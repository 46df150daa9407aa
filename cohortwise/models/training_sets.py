"""Training data for multiple fits, with batched model training and scoring.

Each fold, subsample and ablation fits preprocessing and oversampling on its own training rows, which prevents leakage
from held-out rows. Only synthetic rows are stored per fit. Models that use the same solver share passes over the data.

With many fits on a large cohort, the synthetic rows can be several times the cohort's size. In that case they are only
cached for the first few fits. The rest are oversampled at training time, one group at a time, and each group's rows
are released before the next group starts.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from itertools import batched
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.functions.expressions import quote
from cohortwise.models.boosting import GrownTrees, boost, grow_forests, with_covers
from cohortwise.models.examples import (
    FULL_BATCH,
    Batch,
    Examples,
    ExampleSets,
    Vectors,
    select_batch_rows,
)
from cohortwise.models.ledger import Entry, FitLedger, BufferedModelWriter, TrainedModel
from cohortwise.models.linear import LinearClassifier
from cohortwise.models.logistic import fit_linear_models
from cohortwise.models.losses import LOG_LOSS
from cohortwise.models.network import train_networks
from cohortwise.models.outcome_model import OutcomeModel
from cohortwise.models.oversampling import SyntheticBatch, smote_per_fit
from cohortwise.models.preparation import Preparation
from cohortwise.models.recipes import PreprocessingRecipe
from cohortwise.models.settings import ModelSettings
from cohortwise.models.stored_cohort import (
    FITTED,
    OUTCOME_TARGET,
    CohortBlock,
    FitSpec,
    StoredCohort,
    Target,
)
from cohortwise.operators.blocks import group_positions
from cohortwise.operators.packing import PackedArray
from cohortwise.operators.shards import Shards
from cohortwise.protocol import KEY, SEED
from cohortwise.session import run_concurrently

SYNTHETIC = "synthetic"
# How long completed models and checkpoints are buffered so that ledger writes can be batched.
RECORD_SECONDS = 30
# Maximum total size of the models sent to executors in one scoring pass of a hyperparameter search.
SCORED_MODEL_BYTES = 64 << 20
# Number of fits whose synthetic rows are always cached: enough for the full fit and the five folds a search reuses.
KEPT_FITS = 6
# Maximum synthetic rows per training group for the remaining fits. A single fit may exceed this limit.
GROUP_SYNTHETIC_ROWS = 5_000_000

_SOLVERS = {
    "logistic": fit_linear_models,
    "linear": fit_linear_models,
    "boosted": boost,
    "leafwise": boost,
    "forest": grow_forests,
    "neural": train_networks,
}

# Extracts the model's input vectors from a set of examples.
FeatureExtractor = Callable[[Examples], Vectors]
_DEFAULT_EXTRACTOR: FeatureExtractor = attrgetter("features")
# A fit index and a packed chunk of that fit's synthetic examples.
_PackedSyntheticRows = tuple[int, list[PackedArray]]


class TrainingTask(NamedTuple):
    """The fit and settings of one model to train."""

    fit: FitSpec
    settings: ModelSettings


class TrainingSets:
    """Stores patient data for a set of fits and caches the models trained on it. Patient keys must be unique.

    With a ``ledger``, models are persisted as they complete, and models completed by an earlier run are reused.
    Partially trained boosted models resume from their last checkpointed tree.

    List frequently reused fits first, because later fits may be oversampled again on every use.
    """

    def __init__(
        self,
        patients: DataFrame,
        fits: Iterable[FitSpec],
        oversample: bool = True,
        seed: int = SEED,
        ledger: FitLedger | None = None,
        target: Target = OUTCOME_TARGET,
    ):
        self.spark = patients.sparkSession
        self.seed = seed
        self._oversample = oversample
        self._ledger = ledger
        self._target = target
        self._target_type = patients.schema[target.column].dataType.simpleString()
        self._fit_nos = {fit: fit_no for fit_no, fit in enumerate(dict.fromkeys(fits))}
        self._trained: dict[TrainingTask, TrainedModel] = {}
        self._preparations: dict[FitSpec, Preparation] = {}

        self._cohort = cohort = StoredCohort(
            patients, list(self._fit_nos), target, seed
        )
        n_dense = len(cohort.number_names)
        widths = [
            n_dense + int(recipe.indicators.max()) + 1 for recipe in cohort.recipes
        ]
        self._kept = range(len(self._fit_nos))
        self._real = cohort.shards
        self.examples = ExampleSets(
            self._without_synthetic(), widths, n_dense, cohort.n_rows, seed
        )
        if oversample:
            if len(self._groups(self._kept)) > 1:
                self._kept = self._kept[:KEPT_FITS]
            balanced = self._balanced(self._kept)
            self.examples = replace(
                self.examples, shards=self._prepared(balanced, self._kept)
            )
            self._real = balanced.map(itemgetter(0))
            cohort.shards.discard()

    def n_fitted(self, fit: FitSpec) -> int:
        """Return the number of training rows in a fit, excluding synthetic rows."""
        return self._cohort.sizes[self._fit_nos[fit]]

    def preparation(self, fit: FitSpec) -> Preparation:
        if fit not in self._preparations:
            self._preparations[fit] = self._cohort.preparation(self._fit_nos[fit])
        return self._preparations[fit]

    def train(self, tasks: Sequence[TrainingTask]) -> list[TrainedModel]:
        """Return each task's model, training any that are missing. Solvers run concurrently."""
        pending = {
            task: self._entry(task) for task in tasks if task not in self._trained
        }
        completed = self._ledger.find(pending.values()) if self._ledger else {}
        cached_fit_tasks = []
        uncached_fit_tasks = []
        for task, entry in pending.items():
            if model := completed.get(entry) or self._rate_only(task.fit):
                self._trained[task] = model
            else:
                (
                    cached_fit_tasks
                    if self._fit_nos[task.fit] in self._kept
                    else uncached_fit_tasks
                ).append(task)
        run_concurrently(
            self.spark,
            [
                *self._trainings(self.examples, cached_fit_tasks),
                partial(self._train_in_groups, uncached_fit_tasks),
            ],
        )
        return [self._trained[task] for task in tasks]

    def forget(self, tasks: Iterable[TrainingTask]) -> None:
        """Evict these tasks' models from the cache. They are reloaded from the ledger or retrained if needed again."""
        for task in tasks:
            self._trained.pop(task, None)

    def score(self, tasks: Sequence[TrainingTask], *roles: str) -> DataFrame:
        """Predict ``p`` for each task on its fit's rows in the given roles, in one pass. ``task_no`` is zero-based."""
        models_by_fit = self._by_fit(tasks)
        predict = self._target.loss.prediction
        column_names = ["role", KEY, self._target.column, "task_no", "p"]

        def score_shard(
            get_examples: Callable[..., Examples],
        ) -> Iterator[pa.RecordBatch]:
            for role in roles:
                for task_no, examples, margins in _compute_margins(
                    models_by_fit, role, get_examples
                ):
                    n_rows = len(margins)
                    targets = pa.array(examples.targets, from_pandas=True)
                    columns = [
                        pa.repeat(role, n_rows),
                        examples.keys,
                        targets,
                        np.full(n_rows, task_no),
                        predict(margins),
                    ]
                    yield pa.record_batch(columns, column_names)

        column_types = ["string", "bigint", self._target_type, "int", "double"]
        schema = ", ".join(map("{} {}".format, map(quote, column_names), column_types))
        return self._shards_for(tasks, roles).to_frame(score_shard, schema)

    def totals(
        self,
        tasks: Sequence[TrainingTask],
        role: str,
        stats_fn: Callable[..., tuple],
        extractor: FeatureExtractor = _DEFAULT_EXTRACTOR,
    ) -> list[list[float]]:
        """For each task, sum ``stats_fn(margins, targets)`` over its fit's rows in the given role."""

        def compute_partials(
            models_by_fit: Mapping, get_examples: Callable[..., Examples]
        ) -> Iterator[tuple[int, np.ndarray]]:
            for task_no, examples, margins in _compute_margins(
                models_by_fit, role, get_examples, extractor
            ):
                yield task_no, np.array(stats_fn(margins, examples.targets))

        results = []
        max_model_bytes = max(map(_model_size_bytes, self.train(tasks)), default=1)
        shards = self._shards_for(tasks, [role])
        for task_batch in batched(tasks, max(SCORED_MODEL_BYTES // max_model_bytes, 1)):
            totals_by_task = shards.sum(
                partial(compute_partials, self._by_fit(task_batch))
            )
            results += [
                totals_by_task[task_no].tolist() for task_no in range(len(task_batch))
            ]
        return results

    def f1(self, tasks: Sequence[TrainingTask], role: str) -> list[float]:
        """Return each task's F1 score on its labelled rows in the given role."""

        def count_tp_and_errors(
            log_odds: np.ndarray, labels: np.ndarray
        ) -> tuple[int, int]:
            return ((log_odds >= 0) & (labels == 1)).sum(), (
                (log_odds < 0) == labels
            ).sum()

        return [
            2 * tp / max(2 * tp + errors, 1)
            for tp, errors in self.totals(tasks, role, count_tp_and_errors)
        ]

    def squared_errors(
        self,
        tasks: Sequence[TrainingTask],
        role: str,
        extractor: FeatureExtractor = _DEFAULT_EXTRACTOR,
    ) -> list[float]:
        """Return each task's mean squared error on its labelled rows in the given role, or 0 if there are none."""

        def compute_sse_and_count(
            predictions: np.ndarray, targets: np.ndarray
        ) -> tuple[float, int]:
            return np.nansum((targets - predictions) ** 2), np.isfinite(targets).sum()

        return [
            sse / max(n_rows, 1)
            for sse, n_rows in self.totals(
                tasks, role, compute_sse_and_count, extractor
            )
        ]

    def model(self, task: TrainingTask) -> OutcomeModel:
        """Return a task's model bundled with its preprocessor, ready to save, score and explain."""
        (trained,) = self.train([task])
        if isinstance(trained, GrownTrees):
            with self._examples_of([fit_no := self._fit_nos[task.fit]]) as examples:
                trained = with_covers(examples, fit_no, trained)
        return OutcomeModel(self.preparation(task.fit), task.settings, trained)

    def _prepared(self, block_shards: Shards, fit_nos: Collection[int]) -> Shards:
        """Map each raw block and its ``_PackedSyntheticRows`` to an ``ExampleProvider`` that also accepts a role."""
        recipes = self._cohort.recipes
        return block_shards.map(
            lambda pair: partial(_prepare_examples, recipes, fit_nos, *pair)
        )

    def _without_synthetic(self) -> Shards:
        return self._prepared(
            self._real.map(lambda block: (block, [])), range(len(self._fit_nos))
        )

    def _balanced(self, fit_nos: Sequence[int]) -> Shards:
        """Oversample these fits and store each raw block with its partition of the synthetic rows."""
        synthetic = smote_per_fit(
            replace(self.examples, shards=self._without_synthetic()), fits=fit_nos
        )
        return self._real.receive(
            synthetic, partial(_partition_synthetic_rows, self._real.count)
        )

    @contextmanager
    def _examples_of(self, fit_nos: Sequence[int]) -> Iterator[ExampleSets]:
        """Yield examples that include these fits' synthetic rows. Rows generated on demand are released on exit."""
        if all(fit_no in self._kept for fit_no in fit_nos):
            yield self.examples
            return
        balanced = self._balanced(fit_nos)
        try:
            yield replace(self.examples, shards=self._prepared(balanced, fit_nos))
        finally:
            balanced.discard()

    def _shards_for(
        self, tasks: Sequence[TrainingTask], roles: Sequence[str]
    ) -> Shards:
        """Return shards with these tasks' rows in the given roles. The rows stay available while referenced."""
        fit_nos = sorted({self._fit_nos[task.fit] for task in tasks})
        if SYNTHETIC in roles and any(fit_no not in self._kept for fit_no in fit_nos):
            return self._prepared(self._balanced(fit_nos), fit_nos)
        return self.examples.shards

    def _groups(self, fit_nos: Iterable[int]) -> list[list[int]]:
        groups, n_rows = [], math.inf
        for fit_no in sorted(fit_nos):
            n_synthetic = abs(
                self._cohort.sizes[fit_no] - 2 * self._cohort.target_sums[fit_no]
            )
            if n_rows + n_synthetic > GROUP_SYNTHETIC_ROWS:
                groups.append([])
                n_rows = 0
            groups[-1].append(fit_no)
            n_rows += n_synthetic
        return groups

    def _entry(self, task: TrainingTask) -> Entry:
        fit_no, fit = self._fit_nos[task.fit], task.fit
        fingerprint = f"{self._cohort.sizes[fit_no]} rows {self._cohort.digests[fit_no] % 2**64:016x}"
        preprocessing = (
            f"{self._target.preset} preset, seed {self.seed}"
            + ", oversampled" * self._oversample
        )
        fold = f"{fit.learns}, without {fit.without}" if fit.without else fit.learns
        return Entry.of(f"{fingerprint}, {preprocessing}", fold, task.settings)

    def _rate_only(self, fit: FitSpec) -> LinearClassifier | None:
        """Return an intercept-only model if the fit has no rows or only one class, otherwise None."""
        fit_no = self._fit_nos[fit]
        n_rows = self._cohort.sizes[fit_no]
        n_positive = self._cohort.target_sums[fit_no]
        if n_rows and (self._target.loss is not LOG_LOSS or 0 < n_positive < n_rows):
            return None
        return LinearClassifier(
            [0.0] * self.examples.widths[fit_no],
            math.log((n_positive + 0.5) / (n_rows - n_positive + 0.5)),
        )

    def _train_in_groups(self, tasks: Sequence[TrainingTask]) -> None:
        for group in self._groups({self._fit_nos[task.fit] for task in tasks}):
            with self._examples_of(group) as examples:
                group_tasks = [
                    task for task in tasks if self._fit_nos[task.fit] in group
                ]
                run_concurrently(self.spark, self._trainings(examples, group_tasks))

    def _trainings(
        self, examples: ExampleSets, tasks: Sequence[TrainingTask]
    ) -> list[Callable[[], None]]:
        """Return one training callable per solver. Both boosted tree families share their bins and data passes."""
        tasks_by_solver = defaultdict(list)
        for task in tasks:
            tasks_by_solver[_SOLVERS[task.settings.family]].append(task)
        return [
            partial(self._train_together, examples, solver_tasks)
            for solver_tasks in tasks_by_solver.values()
        ]

    def _train_together(
        self, examples: ExampleSets, tasks: Sequence[TrainingTask]
    ) -> None:
        solver = _SOLVERS[tasks[0].settings.family]
        model_specs = [(self._fit_nos[fit], settings) for fit, settings in tasks]
        entries = list(map(self._entry, tasks))
        with BufferedModelWriter(self._ledger, RECORD_SECONDS) as writer:
            if self._ledger and solver is boost:
                checkpoints = self._ledger.find(entries, partial=True)
                solver = partial(
                    boost,
                    begun={
                        task_no: checkpoints[entry]
                        for task_no, entry in enumerate(entries)
                        if entry in checkpoints
                    },
                    report=lambda progress: writer.advanced(
                        {entries[task_no]: trees for task_no, trees in progress.items()}
                    ),
                )
            for task_no, model in solver(examples, model_specs, self._target.loss):
                self._trained[tasks[task_no]] = model
                writer.finished(entries[task_no], model)

    def _by_fit(
        self, tasks: Sequence[TrainingTask]
    ) -> dict[int, dict[int, TrainedModel]]:
        models_by_fit = defaultdict(dict)
        for task_no, (task, model) in enumerate(zip(tasks, self.train(tasks))):
            models_by_fit[self._fit_nos[task.fit]][task_no] = model
        return models_by_fit


def _prepare_examples(
    recipes: Sequence[PreprocessingRecipe],
    complete_fits: Collection[int],
    block: CohortBlock,
    synthetic: Sequence[_PackedSyntheticRows],
    fit: int,
    role: str | None = None,
    batch: Batch = FULL_BATCH,
) -> Examples:
    """Return a fit's examples in the given role, or all its training rows (real and synthetic) if ``role`` is None."""
    if role not in (None, SYNTHETIC):
        return block.examples(fit, role, recipes[fit], batch)
    if fit not in complete_fits:
        raise LookupError(
            f"The synthetic rows of fit {fit} are not kept in these shards."
        )
    real = block.examples(fit, FITTED, recipes[fit], batch)
    synthetic_chunks = (
        Examples.unpacked(packed) for fit_no, packed in synthetic if fit_no == fit
    )
    sampled_chunks = (
        chunk.take(select_batch_rows(chunk.draws, batch)) for chunk in synthetic_chunks
    )
    return Examples.stack([real.take(slice(0)) if role else real, *sampled_chunks])


def _model_size_bytes(model: TrainedModel) -> int:
    return sum(np.asarray(values).nbytes for values in vars(model).values())


def _partition_synthetic_rows(
    n_shards: int, block: Iterable[SyntheticBatch]
) -> Iterator[tuple[int, _PackedSyntheticRows]]:
    for batch in block:
        for shard_no, indices in group_positions(
            (batch.places * n_shards).astype(np.int64)
        ):
            yield shard_no, (batch.fit, batch.examples.take(indices).packed())


def _compute_margins(
    models_by_fit: Mapping[int, Mapping[int, TrainedModel]],
    role: str,
    get_examples: Callable[..., Examples],
    extractor: FeatureExtractor = _DEFAULT_EXTRACTOR,
) -> Iterator[tuple[int, Examples, np.ndarray]]:
    for fit, models in models_by_fit.items():
        examples = get_examples(fit, role)
        vectors = extractor(examples)
        for task_no, model in models.items():
            yield task_no, examples, model.margins(vectors)
