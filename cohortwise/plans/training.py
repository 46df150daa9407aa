"""Jobs for training, tuning and validating outcome models.

Jobs that fit many models log each completed fit in the ``finished_fits`` table and skip those fits when rerun.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.clinical import audited_subgroups
from cohortwise.functions.expressions import array, literal
from cohortwise.models import selection
from cohortwise.models.budgets import (
    FULL_TRIALS,
    SELECTION_BUDGET,
    TUNING_BUDGET,
    Budget,
)
from cohortwise.models.ledger import FitLedger
from cohortwise.models.outcome_model import (
    BEST_MODEL_NAME,
    CalibratedModel,
    ModelStore,
    OutcomeModel,
)
from cohortwise.models.selection import REPEATS, HOLDOUT_FIT, Trial
from cohortwise.models.settings import (
    BoostedTrees,
    LeafLimitedTrees,
    Logistic,
    NeuralNetwork,
    ModelSettings,
)
from cohortwise.models.stored_cohort import FITTED, TEST, FitSpec
from cohortwise.models.training_sets import TrainingTask, TrainingSets
from cohortwise.operators import metrics
from cohortwise.operators.calibration import needs_calibration
from cohortwise.operators.frames import (
    derive_columns,
    project,
    create_local_table,
    summarize,
)
from cohortwise.operators.sampling import stratified_split
from cohortwise.protocol import DECISION_THRESHOLD, KEY, LABEL, RAW_INPUTS, SEED
from cohortwise.session import run_concurrently
from cohortwise.sources.outputs import OutputFolder
from cohortwise.sources.storage import checkpoint
from cohortwise.sources.tables import read_intake, read_split_patients, read_patients

SETTINGS_FILE = "best_settings.json"


def _fit_and_score(
    spark: SparkSession, data_dir: str, out_dir: str | None, settings: ModelSettings
) -> DataFrame:
    store = get_model_store(
        OutputFolder(spark, out_dir, f"fit-{settings.family}", data_dir)
    )
    training_sets = train_on_split(
        read_split_patients(spark, data_dir), {settings.family: settings}, store
    )
    return project(
        training_sets.score([TrainingTask(HOLDOUT_FIT, settings)], TEST),
        KEY,
        "p",
        predicted=metrics.predicted_class_expr(),
    )


def get_model_store(output: OutputFolder) -> ModelStore:
    """Return the model store in a training job's output folder."""
    return ModelStore(output.spark, output.path("models"))


def train_on_split(
    split_df: DataFrame,
    candidates: Mapping[str, ModelSettings],
    store: ModelStore,
    seed: int = SEED,
) -> TrainingSets:
    """Train each candidate on the training split given by ``split_name``, and save it by name along with the split."""
    training_sets = TrainingSets(split_df, [HOLDOUT_FIT], seed=seed)
    training_sets.train(
        [TrainingTask(HOLDOUT_FIT, settings) for settings in candidates.values()]
    )
    models = {
        name: training_sets.model(TrainingTask(HOLDOUT_FIT, settings))
        for name, settings in candidates.items()
    }
    run_concurrently(
        store.spark,
        [partial(store.save, name, model, split_df) for name, model in models.items()],
    )
    return training_sets


def load_or_train_models(
    output: OutputFolder,
    data_dir: str,
    model_dir: str | None,
    fallback_candidates: Mapping[str, ModelSettings],
) -> ModelStore:
    """Return the store at ``model_dir`` if given; otherwise train on the stored split and save the models in ``output``."""
    if model_dir:
        return ModelStore(output.spark, model_dir)
    train_on_split(
        read_split_patients(output.spark, data_dir),
        fallback_candidates,
        get_model_store(output),
    )
    return get_model_store(output)


def fit_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Train and save depth-limited boosted trees, and score the test split."""
    return _fit_and_score(spark, data_dir, out_dir, settings)


def fit_leaf_limited_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: LeafLimitedTrees = LeafLimitedTrees(),
) -> DataFrame:
    """Train and save boosted trees limited by leaf count and leaf size, and score the test split."""
    return _fit_and_score(spark, data_dir, out_dir, settings)


def fit_neural_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: NeuralNetwork = NeuralNetwork(),
) -> DataFrame:
    """Train and save a neural network with two hidden layers, and score the test split."""
    return _fit_and_score(spark, data_dir, out_dir, settings)


def score_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score intake records with the best model saved in ``model_dir``, and write the scores.

    If ``model_dir`` is not given, a logistic model is first trained on the stored split and saved as the best model.
    """
    output = OutputFolder(spark, out_dir, "score-intake", data_dir)
    store = load_or_train_models(
        output, data_dir, model_dir, {BEST_MODEL_NAME: Logistic()}
    )
    scored_df = store.load(BEST_MODEL_NAME).score(
        read_intake(spark, data_dir, (KEY, *RAW_INPUTS))
    )
    return output.parquet(
        "scores",
        project(
            scored_df, "record_id", KEY, "p", decision=metrics.decision_label_expr()
        ),
    )


def get_fit_log(output: OutputFolder) -> FitLedger:
    """Return the log of completed fits in a job's output folder."""
    return FitLedger(output.spark, output.path("finished_fits"))


def _build_cv_folds(
    output: OutputFolder, data_dir: str, fits: Sequence[FitSpec], repeats: int = 1
) -> TrainingSets:
    folds_df = selection.with_folds(
        read_split_patients(output.spark, data_dir, "train"), repeats
    )
    return TrainingSets(folds_df, fits, ledger=get_fit_log(output))


def cross_validate_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ModelSettings = Logistic(),
) -> DataFrame:
    """Estimate a model's performance and its variability with five-fold cross-validation repeated three times."""
    output = OutputFolder(spark, out_dir, "cross-validate", data_dir)
    training_sets = _build_cv_folds(
        output, data_dir, selection.build_cv_fits(REPEATS), REPEATS
    )
    return selection.cross_validate(training_sets, [settings]).drop("model_name")


def training_size_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ModelSettings = Logistic(),
) -> DataFrame:
    """Compute a learning curve by training on increasing fractions of the data, to show whether more data would help."""
    output = OutputFolder(spark, out_dir, "size-curve", data_dir)
    return selection.compute_learning_curve(
        _build_cv_folds(output, data_dir, selection.build_learning_curve_fits()),
        settings,
    )


def _tune(
    spark: SparkSession, data_dir: str, out_dir: str | None, budget: Budget
) -> list[Trial]:
    output = OutputFolder(spark, out_dir, "tune", data_dir, budget)
    trials = selection.search(
        _build_cv_folds(output, data_dir, selection.build_cv_fits()), budget
    )
    output.document(
        SETTINGS_FILE,
        {
            family: asdict(settings)
            for family, settings in selection.get_best_settings(trials).items()
        },
    )
    return trials


def build_trials_table(
    trials: Sequence[Trial], spark: SparkSession, merit: str = "mean_f1"
) -> DataFrame:
    """Build a DataFrame with one row per trial, with its hyperparameters serialized as JSON."""
    rows = []
    for trial in trials:
        settings_json = json.dumps(asdict(trial.settings))
        rows.append(
            (
                trial.settings.family,
                trial.trial_no,
                settings_json,
                trial.merit,
                trial.is_best,
            )
        )
    schema = f"model_name string, trial_no int, settings string, {merit} double, is_best boolean"
    return create_local_table(spark, rows, schema)


def tune_logistic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trials: int = FULL_TRIALS[Logistic.family],
) -> DataFrame:
    """Search for the regularization strength with the best cross-validated F1, and write it as JSON."""
    completed_trials = _tune(
        spark, data_dir, out_dir, Budget({Logistic.family: trials})
    )
    rows = [
        (trial.trial_no, trial.settings.c, trial.merit, trial.is_best)
        for trial in completed_trials
    ]
    return create_local_table(
        spark, rows, "trial_no int, c double, mean_f1 double, is_best boolean"
    )


def tune_nonlinear_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: Budget = TUNING_BUDGET,
) -> DataFrame:
    """Tune the hyperparameters of both tree models and the neural network for the best mean five-fold F1.

    Returns one row per trial, each fitted on all five folds. Later trials are sampled near the best earlier ones.
    The best hyperparameters are written as JSON.
    """
    return build_trials_table(_tune(spark, data_dir, out_dir, budget), spark)


def feature_ablation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ModelSettings = BoostedTrees(),
) -> DataFrame:
    """Measure each engineered feature's contribution by refitting the preprocessor and model without it."""
    fit_log = get_fit_log(OutputFolder(spark, out_dir, "ablation", data_dir))
    training_sets = TrainingSets(
        read_split_patients(spark, data_dir),
        selection.build_ablation_fits(),
        ledger=fit_log,
    )
    return selection.run_ablation(training_sets, settings)


def recalibrate_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ModelSettings = Logistic(),
) -> DataFrame:
    """Recalibrate a model across five folds; save the result if it was needed and helps, otherwise the base model."""
    split_df = read_split_patients(spark, data_dir)
    training_sets = TrainingSets(
        selection.with_folds(split_df), [HOLDOUT_FIT, *selection.build_cv_fits()]
    )
    result = selection.recalibrate(training_sets, settings)
    final_model = result.model if result.kept else result.model.base
    get_model_store(OutputFolder(spark, out_dir, "recalibrate", data_dir)).save(
        BEST_MODEL_NAME, final_model, split_df
    )
    return project(
        result.scores,
        KEY,
        LABEL,
        p_base="p",
        p_calibrated="calibrated_p",
        kept=literal(result.kept),
        p_final="calibrated_p" if result.kept else "p",
    )


def train_and_select(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: Budget = SELECTION_BUDGET,
    seed: int = SEED,
) -> DataFrame:
    """Run the training job: split the cohort, tune and fit each family, select and audit the best, and save all outputs.

    Returns each labelled patient's split assignment and each model's probability before recalibration.
    """
    output = OutputFolder(spark, out_dir, "train", data_dir)
    patients = checkpoint(stratified_split(read_patients(spark, data_dir), seed=seed))
    output.parquet("split_members.parquet", project(patients, KEY, "split_name"))
    fits = [
        HOLDOUT_FIT,
        *selection.build_cv_fits(REPEATS),
        *selection.build_learning_curve_fits(),
        *selection.build_ablation_fits(),
    ]
    training_sets = TrainingSets(
        selection.with_folds(patients, REPEATS, seed),
        fits,
        seed=seed,
        ledger=get_fit_log(output),
    )

    trials = selection.search(training_sets, budget)
    best_settings = selection.get_best_settings(trials)
    # Train in one batch so that a family's refit, repeated CV folds and ablations share passes over the data.
    tasks = [
        TrainingTask(fit, settings)
        for settings in best_settings.values()
        for fit in (HOLDOUT_FIT, *selection.build_cv_fits(REPEATS))
    ]
    if BoostedTrees.family in best_settings:
        tasks += [
            TrainingTask(fit, best_settings[BoostedTrees.family])
            for fit in selection.build_ablation_fits()
        ]
    training_sets.train(tasks)
    scored_df = _refit_and_score(training_sets, best_settings)
    test_df = scored_df.filter("split_name = 'test'")
    leaderboard_df = checkpoint(metrics.leaderboard(test_df))
    champion = _select_champion(training_sets, best_settings, test_df, leaderboard_df)

    tables = {
        "cross_validation": lambda: selection.cross_validate(
            training_sets, list(best_settings.values())
        ),
        "ablation": lambda: selection.run_ablation(
            training_sets,
            best_settings.get(BoostedTrees.family, best_settings[champion.family]),
        ),
        "learning_curve": lambda: selection.compute_learning_curve(
            training_sets, best_settings[champion.family]
        ).coalesce(1),
        "holdout_metrics": lambda: leaderboard_df,
        "confusion_matrices": lambda: metrics.confusion(test_df, ["model_name"]),
        "calibration": lambda: metrics.calibration_curve(test_df, ["model_name"]),
        "trials": lambda: build_trials_table(trials, spark).coalesce(1),
    }
    models = {
        family: training_sets.model(TrainingTask(HOLDOUT_FIT, settings))
        for family, settings in best_settings.items()
    } | {BEST_MODEL_NAME: champion.model}
    save_actions = [
        partial(get_model_store(output).save, name, model, patients)
        for name, model in models.items()
    ]
    run_concurrently(
        spark,
        [
            partial(output.csv_tables, tables),
            partial(_write_fairness_audit, champion, patients, output),
            *save_actions,
        ],
    )
    settings = {
        family: asdict(family_settings)
        for family, family_settings in best_settings.items()
    }
    output.document(SETTINGS_FILE, champion.summary() | settings)

    probability_exprs = {
        f"p_{family}": f"max(IF(model_name = '{family}', p, NULL))"
        for family in sorted(best_settings)
    }
    return summarize(
        scored_df,
        [KEY, LABEL, "split_name"],
        **probability_exprs,
        best_model=literal(champion.family),
    )


@dataclass(frozen=True)
class _Champion:
    """The model with the best test F1, after any recalibration, with its test scores and decision threshold."""

    family: str
    test_f1: float | None
    model: OutcomeModel | CalibratedModel
    scores: DataFrame
    threshold: float

    def summary(self) -> dict:
        return {
            "best_model": self.family,
            "test_f1": self.test_f1,
            "threshold": self.threshold,
            "recalibrated": isinstance(self.model, CalibratedModel),
        }


def _refit_and_score(
    training_sets: TrainingSets, best_settings: dict[str, ModelSettings]
) -> DataFrame:
    """Refit each model family on the full training split, and score the train and test splits."""
    scored_df = training_sets.score(
        [TrainingTask(HOLDOUT_FIT, settings) for settings in best_settings.values()],
        FITTED,
        TEST,
    )
    split_name_expr = f"IF(role = '{TEST}', 'test', 'train')"
    model_name_expr = f"{array(map(literal, best_settings))}[task_no]"
    return checkpoint(
        project(
            scored_df,
            KEY,
            LABEL,
            "p",
            model_name=model_name_expr,
            split_name=split_name_expr,
        )
    )


def _select_champion(
    training_sets: TrainingSets,
    best_settings: dict[str, ModelSettings],
    test_df: DataFrame,
    leaderboard_df: DataFrame,
) -> _Champion:
    best_row = leaderboard_df.filter("is_best").first()
    family = best_row.model_name if best_row else min(best_settings)
    model = training_sets.model(TrainingTask(HOLDOUT_FIT, best_settings[family]))
    scores_df = test_df.filter(f"model_name = {literal(family)}")
    if best_row is None:
        return _Champion(family, None, model, scores_df, DECISION_THRESHOLD)
    if (
        needs_calibration(best_row.brier, best_row.ece)
        and (
            recalibration := selection.recalibrate(training_sets, best_settings[family])
        ).kept
    ):
        model = recalibration.model
        scores_df = derive_columns(
            recalibration.scores, p="calibrated_p", model_name=literal(family)
        )
    min_cost_row = (
        metrics.threshold_costs(scores_df, ["model_name"]).filter("is_best").first()
    )
    return _Champion(
        family, best_row.f1, model, scores_df, min_cost_row.threshold_pct / 100
    )


def _write_fairness_audit(
    champion: _Champion, patients: DataFrame, output: OutputFolder
) -> None:
    """Write the champion model's subgroup metrics and fairness results at its decision threshold."""
    scored_df = champion.scores.join(patients.drop(LABEL), KEY)
    subgroups_df = checkpoint(
        metrics.metrics_by_subgroup(
            scored_df, ["model_name"], audited_subgroups(), champion.threshold
        )
    )
    output.csv("subgroups", subgroups_df)
    output.csv("fairness", metrics.fairness_gaps(subgroups_df, ["model_name"]))
