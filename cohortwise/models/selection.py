"""Model selection and validation: hyperparameter search, cross-validation, learning curves, ablation and recalibration.

Each analysis has a function that builds the fit specs it needs. Prepare them together in one ``TrainingSets`` so that
fits and models shared between analyses are computed only once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from statistics import fmean, pstdev

from pyspark.sql import DataFrame

from cohortwise.functions.expressions import over
from cohortwise.models.budgets import Budget
from cohortwise.models.outcome_model import CalibratedModel
from cohortwise.models.settings import ModelSettings
from cohortwise.models.stored_cohort import FITTED, TEST, VALIDATION, FitSpec
from cohortwise.models.training_sets import TrainingTask, TrainingSets
from cohortwise.operators.calibration import IsotonicMaps, calibration_verdicts
from cohortwise.operators.frames import (
    derive_columns,
    project,
    create_local_table,
    summarize,
)
from cohortwise.operators.metrics import confusion, model_metrics
from cohortwise.operators.sampling import stratified_folds
from cohortwise.protocol import (
    ENGINEERED_FEATURES,
    KEY,
    LABEL,
    HAS_LABEL,
    MODEL_INPUTS,
    SEED,
)
from cohortwise.session import run_concurrently
from cohortwise.sources.storage import checkpoint

FOLDS = 5
REPEATS = 3
TRAINING_FRACTIONS = (0.1, 0.325, 0.55, 0.775, 1.0)

_IS_TEST = "split_name = 'test'"
HOLDOUT_FIT = FitSpec(learns="split_name = 'train'", tests=_IS_TEST)


def with_folds(
    patients_df: DataFrame, repeats: int = 1, seed: int = SEED, stratum: str = LABEL
) -> DataFrame:
    """Assign patients whose ``split_name`` is 'train' to stratified folds, adding a ``fold_<n>`` column per repeat.

    ``place`` is a patient's position in the first repeat's shuffle. Only rows whose ``stratum`` is 0 or 1 are assigned.
    """
    train_df = project(patients_df.filter(HOLDOUT_FIT.learns), KEY, stratum=stratum)
    folds_df = stratified_folds(train_df, FOLDS, repeats, "stratum", seed=seed)
    fold_exprs = {
        f"fold_{repeat}": f"max(IF(repeat_no = {repeat}, fold_no, NULL))"
        for repeat in range(1, repeats + 1)
    }
    return patients_df.join(
        summarize(
            folds_df, [KEY], place="max(IF(repeat_no = 1, place, NULL))", **fold_exprs
        ),
        KEY,
        "left",
    )


def build_cv_fits(repeats: int = 1, share: float = 1.0) -> list[FitSpec]:
    """Build one fit per repeat and fold, training on a fraction of the other folds and validating on the full fold."""
    return [
        FitSpec(
            learns=f"fold_{repeat} != {fold} AND place < {share}",
            validates=f"fold_{repeat} = {fold}",
            tests=_IS_TEST if repeat == 1 and share == 1 else "false",
        )
        for repeat in range(1, repeats + 1)
        for fold in range(1, FOLDS + 1)
    ]


def build_learning_curve_fits(
    fractions: Sequence[float] = TRAINING_FRACTIONS,
) -> list[FitSpec]:
    return [fit for fraction in fractions for fit in build_cv_fits(share=fraction)]


def build_ablation_fits(features: Sequence[str] = ENGINEERED_FEATURES) -> list[FitSpec]:
    return [replace(HOLDOUT_FIT, without=name) for name in (None, *features)]


@dataclass(frozen=True)
class Trial:
    """One hyperparameter search trial. ``merit`` is its mean validation score across folds."""

    trial_no: int
    settings: ModelSettings
    merit: float
    is_best: bool


def search(
    training_sets: TrainingSets,
    budget: Budget,
    scorer: Callable[[list[TrainingTask], str], Sequence[float]] | None = None,
) -> list[Trial]:
    """Tune each model family over ``build_cv_fits()``, scoring by F1 by default. Ties go to the earlier trial.

    Every trial is trained on every fold with its exact settings. Families are searched concurrently, and
    only the models of each batch's best trial stay in memory.
    """

    def evaluate(batch: Sequence[ModelSettings]) -> list[float]:
        tasks = [
            TrainingTask(fit, settings) for settings in batch for fit in build_cv_fits()
        ]
        mean_scores = [
            fmean(fold_scores)
            for fold_scores in _chunk_by_fold_count(
                (scorer or training_sets.f1)(tasks, VALIDATION)
            )
        ]
        best_settings = batch[mean_scores.index(max(mean_scores))]
        training_sets.forget(task for task in tasks if task.settings != best_settings)
        return mean_scores

    searches = [
        partial(budget.spend, family, training_sets.seed, evaluate)
        for family in budget.trials
    ]
    return [
        Trial(
            trial_no,
            settings,
            score,
            settings is max(trial_scores, key=trial_scores.get),
        )
        for trial_scores in run_concurrently(training_sets.spark, searches)
        for trial_no, (settings, score) in enumerate(trial_scores.items(), 1)
    ]


def get_best_settings(trials: Sequence[Trial]) -> dict[str, ModelSettings]:
    return {trial.settings.family: trial.settings for trial in trials if trial.is_best}


def _chunk_by_fold_count(values: Sequence[float]) -> list[Sequence[float]]:
    return [values[start : start + FOLDS] for start in range(0, len(values), FOLDS)]


def cross_validate(
    training_sets: TrainingSets,
    candidates: Sequence[ModelSettings],
    repeats: int = REPEATS,
) -> DataFrame:
    """Return F1 and ROC AUC for each of ``build_cv_fits(repeats)``, with their mean and population stddev per model."""
    fits = build_cv_fits(repeats)
    tasks = [TrainingTask(fit, settings) for settings in candidates for fit in fits]
    task_rows = [
        (i, task.settings.family, i % len(fits) // FOLDS + 1, i % FOLDS + 1)
        for i, task in enumerate(tasks)
    ]
    tasks_df = create_local_table(
        training_sets.spark,
        task_rows,
        "task_no int, model_name string, repeat_no int, fold_no int",
    )
    metrics_df = project(
        tasks_df.join(
            model_metrics(training_sets.score(tasks, VALIDATION), ["task_no"]),
            "task_no",
            "left",
        ),
        "model_name",
        "repeat_no",
        "fold_no",
        n_good="coalesce(tp + fn, 0)",
        n_poor="coalesce(tn + fp, 0)",
        f1="coalesce(f1, 0D)",
        auc="auc_roc",
    )
    summary_exprs = {
        f"{metric}_{suffix}": f"{agg_function}({metric}) {over(['model_name'])}"
        for metric in ("f1", "auc")
        for suffix, agg_function in (("mean", "avg"), ("std", "stddev_pop"))
    }
    return derive_columns(metrics_df, **summary_exprs)


def compute_learning_curve(
    training_sets: TrainingSets,
    settings: ModelSettings,
    fractions: Sequence[float] = TRAINING_FRACTIONS,
) -> DataFrame:
    """Return training and validation F1 for the nested training subsets of ``build_learning_curve_fits``."""
    tasks = [
        TrainingTask(fit, settings) for fit in build_learning_curve_fits(fractions)
    ]
    train_sizes = _chunk_by_fold_count(
        [training_sets.n_fitted(task.fit) for task in tasks]
    )
    train_scores, valid_scores = (
        _chunk_by_fold_count(training_sets.f1(tasks, role))
        for role in (FITTED, VALIDATION)
    )
    curve_rows = [
        (
            step_no,
            fraction,
            fmean(n_train),
            fmean(train_f1),
            pstdev(train_f1),
            fmean(valid_f1),
            pstdev(valid_f1),
        )
        for step_no, (fraction, n_train, train_f1, valid_f1) in enumerate(
            zip(fractions, train_sizes, train_scores, valid_scores), 1
        )
    ]
    schema = (
        "step_no int, share double, n_train double, "
        "train_f1_mean double, train_f1_std double, valid_f1_mean double, valid_f1_std double"
    )
    return create_local_table(training_sets.spark, curve_rows, schema)


def run_ablation(
    training_sets: TrainingSets,
    settings: ModelSettings,
    features: Sequence[str] = ENGINEERED_FEATURES,
) -> DataFrame:
    """Return the test F1 for each of ``build_ablation_fits`` and its drop from the baseline that uses all features."""
    fits = build_ablation_fits(features)
    task_rows = [(0, "NONE (baseline)", len(MODEL_INPUTS))]
    task_rows += [
        (task_no, name, len(MODEL_INPUTS) - 1)
        for task_no, name in enumerate(features, 1)
    ]
    tasks_df = create_local_table(
        training_sets.spark,
        task_rows,
        "task_no int, feature_removed string, n_inputs int",
    )
    metrics_df = confusion(
        training_sets.score([TrainingTask(fit, settings) for fit in fits], TEST).filter(
            HAS_LABEL
        ),
        ["task_no"],
    )
    return project(
        tasks_df.join(metrics_df, "task_no", "left").fillna(0),
        "feature_removed",
        "n_inputs",
        n_test="n",
        f1="f1",
        f1_drop=f"max(IF(task_no = 0, f1, NULL)) {over()} - f1",
    )


@dataclass(frozen=True)
class RecalibrationResult:
    """The result of ``recalibrate``. ``scores`` has ``p`` and ``calibrated_p`` for each labelled test row."""

    model: CalibratedModel
    scores: DataFrame
    kept: bool


def recalibrate(
    training_sets: TrainingSets, settings: ModelSettings
) -> RecalibrationResult:
    """Calibrate a model over ``build_cv_fits()`` and compare it with the ``HOLDOUT_FIT`` model on the test set."""
    tasks = [TrainingTask(fit, settings) for fit in (*build_cv_fits(), HOLDOUT_FIT)]
    predictions_df = checkpoint(
        training_sets.score(tasks, VALIDATION, TEST).filter(HAS_LABEL)
    )
    calibrators = IsotonicMaps.fit(
        predictions_df.filter(f"role = '{VALIDATION}'"), ["task_no"]
    )
    test_scores_df = summarize(
        calibrators.transform(predictions_df.filter(f"role = '{TEST}'")),
        [KEY, LABEL],
        p=f"max(IF(task_no = {FOLDS}, p, NULL))",
        calibrated_p=f"coalesce(avg(calibrated_p), max(IF(task_no = {FOLDS}, p, NULL)))",
    )
    test_scores_df = checkpoint(test_scores_df)
    *fold_models, base_model = map(training_sets.model, tasks)
    return RecalibrationResult(
        CalibratedModel(base_model, fold_models, calibrators),
        test_scores_df,
        calibration_verdicts(test_scores_df, []).first().kept,
    )
