"""Tests for multi-fit preprocessing, holdout performance, data leakage, and model persistence."""

import json
import pickle
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import TrainValidationSplit

from cohortwise.models import boosting, oversampling, selection, training_sets
from cohortwise.models.estimator import OutcomeClassifier
from cohortwise.models.ledger import FitLedger
from cohortwise.models.outcome_model import ModelStore, score_vectors
from cohortwise.models.preparation import FEATURES_EXPR, Preparation
from cohortwise.models.selection import HOLDOUT_FIT
from cohortwise.models.settings import (
    BoostedTrees,
    LeafLimitedTrees,
    Logistic,
    NeuralNetwork,
)
from cohortwise.models.stored_cohort import (
    FITTED,
    OUTCOME_TARGET,
    TEST,
    VALIDATION,
    StoredCohort,
)
from cohortwise.models.training_sets import SYNTHETIC, TrainingTask, TrainingSets
from cohortwise.operators.encoding import CategoryEncoder
from cohortwise.operators.frames import derive_columns, project
from cohortwise.operators.shards import Shards
from cohortwise.plans import training
from cohortwise.protocol import CATEGORICALS, ENGINEERED_FEATURES
from cohortwise.sources.storage import exists, get_shared_folder
from cohortwise.sources.tables import read_split_patients
from tests import brute_force
from tests.support import assert_same_rows, to_pandas

FITTING_JOBS = ("fit_boosted_trees", "fit_leaf_limited_trees", "fit_neural_network")
WITHOUT_BMI = replace(HOLDOUT_FIT, without="bmi")


@pytest.fixture(scope="module")
def sets(study, spark):
    fits = [HOLDOUT_FIT, WITHOUT_BMI, *selection.build_cv_fits()]
    return TrainingSets(
        selection.with_folds(read_split_patients(spark, study.folder)), fits
    )


def preprocess_features(preprocessor, patients_df):
    rows = project(
        preprocessor.transform(patients_df), "patient_id", features=FEATURES_EXPR
    ).collect()
    return np.array([row.features for row in sorted(rows)])


def collect_training_vectors(sets, fit_index, role):
    batches = sets.examples.shards.blocks.map(
        lambda get_examples: get_examples(fit_index, role)
    ).collect()
    levels = np.arange(sets.examples.widths[fit_index] - sets.examples.n_dense)
    return np.vstack([batch.features.matrix(levels) for batch in batches])[
        np.hstack([b.keys for b in batches]).argsort()
    ]


def test_each_fit_learns_preprocessing_from_its_own_training_rows(study, spark, sets):
    patients_df = selection.with_folds(
        read_split_patients(spark, study.folder)
    ).checkpoint()
    fit = selection.build_cv_fits()[1]
    validation_df = patients_df.where(fit.validates)
    expected = preprocess_features(
        Preparation.fit(patients_df.where(fit.learns)), validation_df
    )
    np.testing.assert_allclose(
        preprocess_features(sets.preparation(fit), validation_df), expected, atol=1e-5
    )
    np.testing.assert_allclose(
        collect_training_vectors(sets, 3, VALIDATION), expected, atol=1e-5
    )


def test_ablated_feature_is_zero_in_training_and_scoring(study, spark, sets):
    expected = preprocess_features(
        sets.preparation(WITHOUT_BMI), read_split_patients(spark, study.folder, "test")
    )
    np.testing.assert_allclose(
        collect_training_vectors(sets, 1, TEST), expected, atol=1e-10
    )
    assert not expected[
        :, sets.preparation(HOLDOUT_FIT).feature_names.index("bmi")
    ].any()


def test_oversampling_balances_classes_without_using_held_out_rows(sets):
    tasks = [
        TrainingTask(fit, Logistic())
        for fit in (HOLDOUT_FIT, *selection.build_cv_fits())
    ]
    for _, scores in to_pandas(
        sets.score(tasks, FITTED, SYNTHETIC, VALIDATION, TEST)
    ).groupby("task_no"):
        is_held_out = scores.role.isin([VALIDATION, TEST])
        assert scores[~is_held_out].outcome_binary.mean() == 0.5
        assert not set(scores[is_held_out].patient_id) & set(
            scores[~is_held_out].patient_id
        )
        assert (scores.role == SYNTHETIC).any()


def test_batched_oversampling_produces_same_synthetic_rows(
    study, spark, sets, monkeypatch
):
    original_search = oversampling.nearest_neighbours
    searched_fits = []

    def spy_search(shards, sizes, settings):
        searched_fits.append(list(sizes))
        return original_search(shards, sizes, settings)

    monkeypatch.setattr(oversampling, "nearest_neighbours", spy_search)
    monkeypatch.setattr(oversampling, "TURN_ROWS", 1)
    batched_sets = TrainingSets(
        read_split_patients(spark, study.folder), [HOLDOUT_FIT, WITHOUT_BMI]
    )
    assert searched_fits == [[0], [1]]
    for fit_index in (0, 1):
        np.testing.assert_array_equal(
            *(
                collect_training_vectors(s, fit_index, SYNTHETIC)
                for s in (batched_sets, sets)
            )
        )


def test_grouped_training_limits_synthetic_checkpoints_and_produces_same_models(
    study, spark, sets, monkeypatch
):
    original_receive = Shards.receive
    received_shards = []
    checkpoint_counts = []

    def count_checkpoints():
        return sum(
            exists(spark, shards.blocks.getCheckpointFile())
            for shards in received_shards
        )

    def spy_receive(*args):
        received_shards.append(original_receive(*args))
        checkpoint_counts.append(count_checkpoints())
        return received_shards[-1]

    monkeypatch.setattr(Shards, "receive", spy_receive)
    monkeypatch.setattr(training_sets, "KEPT_FITS", 1)
    monkeypatch.setattr(training_sets, "GROUP_SYNTHETIC_ROWS", 1)
    fits = [HOLDOUT_FIT, *selection.build_cv_fits()[:2]]
    grouped_sets = TrainingSets(
        selection.with_folds(read_split_patients(spark, study.folder)), fits
    )
    tasks = [TrainingTask(fit, BoostedTrees(trees=2)) for fit in fits]
    np.testing.assert_equal(
        *([vars(model) for model in s.train(tasks)] for s in (grouped_sets, sets))
    )
    assert grouped_sets.f1(tasks, FITTED) == sets.f1(tasks, FITTED)
    assert checkpoint_counts == [1, 2, 2] and count_checkpoints() == 1
    assert (
        grouped_sets.model(tasks[2]).classifier.trees
        == sets.model(tasks[2]).classifier.trees
    )
    assert grouped_sets.f1(tasks[2:], SYNTHETIC) == sets.f1(tasks[2:], SYNTHETIC)


def test_holdout_labels_do_not_leak_into_scores(study, spark, sets):
    relabelled_df = derive_columns(
        read_split_patients(spark, study.folder),
        outcome_binary="IF(split_name = 'test', 1, outcome_binary)",
    )
    tasks = [
        TrainingTask(HOLDOUT_FIT, Logistic()),
        TrainingTask(HOLDOUT_FIT, BoostedTrees(trees=3)),
    ]
    actual_df = TrainingSets(relabelled_df, [HOLDOUT_FIT]).score(tasks, TEST)
    assert_same_rows(
        to_pandas(actual_df),
        to_pandas(sets.score(tasks, TEST).drop("outcome_binary")),
        atol=1e-5,
    )


def test_storage_does_not_scale_with_cardinality_or_fit_count(study, spark):
    def build_and_measure_cohort(patients_df, fits):
        cohort = StoredCohort(
            selection.with_folds(patients_df, 3), fits, OUTCOME_TARGET, seed=1
        )
        return (
            cohort,
            cohort.shards.blocks.map(
                lambda block: len(pickle.dumps(tuple(block)))
            ).sum()
            / cohort.n_rows,
        )

    high_cardinality_df = derive_columns(
        read_split_patients(spark, study.folder), sex="string(pmod(patient_id, 200))"
    )
    _, baseline_row_bytes = build_and_measure_cohort(
        read_split_patients(spark, study.folder), [HOLDOUT_FIT]
    )
    cohort, row_bytes = build_and_measure_cohort(
        high_cardinality_df, [HOLDOUT_FIT, *selection.build_cv_fits(3)]
    )
    assert (
        cohort.n_rows == high_cardinality_df.count()
        and baseline_row_bytes < 180
        and row_bytes == pytest.approx(baseline_row_bytes + 15, abs=1)
    )
    train_df = high_cardinality_df.where(
        "split_name = 'train' AND outcome_binary IN (0, 1)"
    )
    expected = CategoryEncoder.fit(train_df, CATEGORICALS).names(drop_first=True)
    assert cohort.preparation(0).indicator_names == expected and len(expected) > 150


def test_stored_cohort_leaves_single_compact_checkpoint(trainable_study, spark):
    def list_checkpoint_files():
        return set(Path(urlparse(get_shared_folder(spark)).path).glob("rdd-*/part-*"))

    existing_files = list_checkpoint_files()
    cohort = StoredCohort(
        read_split_patients(spark, trainable_study.folder),
        [HOLDOUT_FIT],
        OUTCOME_TARGET,
        seed=1,
    )
    assert (
        sum(path.stat().st_size for path in list_checkpoint_files() - existing_files)
        < 100 * cohort.n_rows
    )


def test_boosted_tree_variants_share_bins_and_match_separate_training(
    sets, monkeypatch
):
    tasks = [
        TrainingTask(HOLDOUT_FIT, settings_cls(trees=2, depth=3, seed=7))
        for settings_cls in (BoostedTrees, LeafLimitedTrees)
    ]
    separate_models = [sets.train([task])[0] for task in tasks]
    compute_cuts = boosting.equal_count_cuts
    cuts = []
    sets.forget(tasks)
    monkeypatch.setattr(
        boosting,
        "equal_count_cuts",
        lambda *args: cuts.append(compute_cuts(*args)) or cuts[-1],
    )
    np.testing.assert_equal(
        list(map(vars, sets.train(tasks))), list(map(vars, separate_models))
    )
    assert len(cuts) == 1


def test_interrupted_run_refits_only_unfinished_models(
    study, spark, tmp_path, monkeypatch
):
    patients_df = read_split_patients(spark, study.folder)
    ledger = FitLedger(spark, str(tmp_path / "fits"))
    started_settings = []
    candidates = [
        BoostedTrees(trees=2),
        BoostedTrees(trees=4),
        Logistic(),
        NeuralNetwork(epochs=2),
    ]
    tasks = [TrainingTask(HOLDOUT_FIT, settings) for settings in candidates]

    def inject_failure(solver):
        def solve_or_fail(examples, models, loss):
            started_settings.extend(settings for _, settings in models)
            for result in solver(examples, models, loss):
                yield result
                if len(models) > 1:
                    raise OSError("stopped")

        return solve_or_fail

    def start_run(df):
        started_settings.clear()
        return TrainingSets(df, [HOLDOUT_FIT], oversample=False, ledger=ledger)

    expected = to_pandas(
        TrainingSets(patients_df, [HOLDOUT_FIT], oversample=False).score(tasks, TEST)
    )
    monkeypatch.setattr(
        training_sets,
        "_SOLVERS",
        {
            name: inject_failure(solver)
            for name, solver in training_sets._SOLVERS.items()
        },
    )
    with pytest.raises(OSError, match="stopped"):
        start_run(patients_df).train(tasks)
    (tmp_path / "fits" / "cut-short" / "_temporary").mkdir(parents=True)
    (tmp_path / "fits" / "cut-short" / "_temporary" / "part-0.parquet").write_text(
        "half"
    )
    assert_same_rows(
        to_pandas(start_run(patients_df.repartition(3)).score(tasks, TEST)), expected
    )
    assert started_settings == [BoostedTrees(trees=4)] and ledger.table().count() == 4
    start_run(
        derive_columns(patients_df, ldl="IF(patient_id % 100 = 0, ldl + 1, ldl)")
    ).train(tasks[2:3])
    assert started_settings == [Logistic()]


def test_interrupted_boosting_resumes_from_checkpointed_trees(
    study, spark, tmp_path, monkeypatch
):
    patients_df = read_split_patients(spark, study.folder)
    ledger = FitLedger(spark, str(tmp_path))
    tasks = [TrainingTask(HOLDOUT_FIT, BoostedTrees(trees=7))]
    original_draw = boosting._draw_samples
    started_trees = []
    (expected,) = TrainingSets(patients_df, [HOLDOUT_FIT]).train(tasks)

    def draw_or_fail(cells, models, tree_indices, seed):
        started_trees.append(tree_indices[0])
        if len(started_trees) == 6:
            raise OSError("stopped")
        return original_draw(cells, models, tree_indices, seed)

    monkeypatch.setattr(boosting, "_draw_samples", draw_or_fail)
    monkeypatch.setattr(boosting, "REPORT_TREES", 2)
    monkeypatch.setattr(training_sets, "RECORD_SECONDS", 0)
    with pytest.raises(OSError, match="stopped"):
        TrainingSets(patients_df, [HOLDOUT_FIT], ledger=ledger).train(tasks)
    assert (ledger.table().count(), ledger.table(partial=True).count()) == (0, 2)
    (resumed,) = TrainingSets(
        patients_df.repartition(3), [HOLDOUT_FIT], ledger=ledger
    ).train(tasks)
    assert started_trees == [0, 1, 2, 3, 4, 5, 4, 5, 6] and ledger.table().count() == 1
    np.testing.assert_equal(vars(resumed), vars(expected))


def test_save_interrupted_at_any_write_preserves_previous_model(
    study, spark, sets, tmp_path, monkeypatch
):
    store = ModelStore(spark, str(tmp_path))
    patients_df = read_split_patients(spark, study.folder, "test")
    old_model, new_model = (
        sets.model(TrainingTask(fit, Logistic()))
        for fit in (HOLDOUT_FIT, selection.build_cv_fits()[0])
    )
    store.save("best", old_model, patients_df)
    original_dumps, remaining_writes = json.dumps, iter(())

    def dumps_or_fail(obj, **kwargs):
        if "indent" in kwargs and next(remaining_writes, None) is None:
            raise OSError("stopped")
        return original_dumps(obj, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(json, "dumps", dumps_or_fail)
        for max_writes in range(8):
            remaining_writes = iter(range(max_writes))
            with pytest.raises(OSError, match="stopped"):
                store.save("best", new_model, patients_df.limit(1))
            loaded = store.load()
            assert (loaded.classifier, loaded.preparation.scaler) == (
                old_model.classifier,
                old_model.preparation.scaler,
            )
    assert_same_rows(
        to_pandas(store.load().score(patients_df)),
        to_pandas(old_model.score(patients_df).select("patient_id", "p")),
    )
    store.save("best", new_model, patients_df.limit(1))
    assert (
        store.load().classifier == new_model.classifier and store.split().count() == 1
    )


@pytest.mark.parametrize("fit", [HOLDOUT_FIT, WITHOUT_BMI])
def test_scoring_uses_single_python_udf_and_matches_saved_preprocessing(
    study, spark, sets, fit
):
    # Inject NaNs, nulls and extreme outliers, with some rows getting more than one.
    patients_df = derive_columns(
        read_split_patients(spark, study.folder),
        creatinine="IF(patient_id % 3 = 0, double('NaN'), creatinine)",
        heart_rate="IF(patient_id % 4 = 0, NULL, heart_rate)",
        treatment_cost="IF(patient_id % 5 = 0, -1e12, treatment_cost)",
    )
    model = sets.model(TrainingTask(fit, Logistic()))
    scored_df = model.score(patients_df)
    expected_df = score_vectors(model.with_features(patients_df), model.classifier)
    assert (
        scored_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert_same_rows(
        to_pandas(scored_df), to_pandas(expected_df.select("patient_id", "p"))
    )


def test_calibrated_model_scores_match_after_reload(study, spark, sets, tmp_path):
    result = selection.recalibrate(sets, Logistic(c=1e-3))
    store = ModelStore(spark, str(tmp_path))
    assert result.kept
    store.save("calibrated", result.model)
    with pytest.raises(FileNotFoundError, match="Run the training job"):
        store.load()
    patients_df = read_split_patients(spark, study.folder, "test").where(
        "outcome_binary IN (0, 1)"
    )
    actual_df = store.load(fallback="calibrated").score(patients_df, "calibrated_p")
    assert actual_df.columns == [*patients_df.columns, "calibrated_p"]
    assert_same_rows(to_pandas(actual_df), to_pandas(result.scores.drop("p")))


@pytest.fixture(scope="module")
def out_root(tmp_path_factory):
    return tmp_path_factory.mktemp("trained")


@pytest.fixture(scope="module")
def trained(trainable_study, out_root):
    """Run the training jobs with default settings and return their results by job name."""
    job_names = (
        *FITTING_JOBS,
        "feature_ablation",
        "cross_validate_model",
        "recalibrate_model",
        "tune_logistic",
    )
    return trainable_study.run_all(
        [getattr(training, name) for name in job_names], out_root
    )


@pytest.mark.slow
@pytest.mark.parametrize("job", FITTING_JOBS)
def test_models_meet_metric_thresholds_and_reload(
    trainable_study, spark, trained, out_root, job
):
    scores = trained[job].result()
    labelled = scores.merge(trainable_study.labelled)
    assert brute_force.f1(labelled.outcome_binary, labelled.p) >= 0.80
    assert brute_force.roc_auc(labelled.outcome_binary, labelled.p) >= 0.90
    (model,) = ModelStore(spark, str(out_root / job / "models")).load_all().values()
    assert_same_rows(
        to_pandas(
            model.score(read_split_patients(spark, trainable_study.folder, "test"))
        ),
        scores[["patient_id", "p"]],
    )


@pytest.mark.slow
def test_classifier_supports_mllib_tuning_and_pipeline_persistence(
    study, spark, tmp_path
):
    patients_df = read_split_patients(spark, study.folder).where(
        "outcome_binary IN (0, 1)"
    )
    classifier = OutcomeClassifier(oversample=False)
    search = TrainValidationSplit(
        estimator=classifier,
        estimatorParamMaps=[{classifier.settings: {"c": c}} for c in (1e-4, 1.0)],
        evaluator=RegressionEvaluator(predictionCol="p", labelCol="outcome_binary"),
        seed=1,
    )
    best_model = search.fit(patients_df).bestModel
    assert best_model.model.settings == Logistic(c=1.0)
    Pipeline(stages=[best_model]).fit(patients_df).save(str(tmp_path / "saved"))
    actual_df = PipelineModel.load(str(tmp_path / "saved")).transform(patients_df)
    assert_same_rows(
        to_pandas(actual_df),
        to_pandas(
            best_model.transform(patients_df).select("patient_id", "p", "prediction")
        ),
    )


@pytest.mark.slow
def test_intake_records_are_scored_with_saved_model(study, tmp_path):
    scores = study.run(training.score_intake, tmp_path / "first")
    assert_same_rows(
        study.run(
            training.score_intake, tmp_path / "later", tmp_path / "first" / "models"
        ),
        scores,
    )
    records = scores.merge(
        study.sql("SELECT DISTINCT record_id, outcome_binary FROM intake_records"),
        how="outer",
    )
    assert (
        records.p.between(0, 1).all()
        and brute_force.roc_auc(records.outcome_binary, records.p) >= 0.90
    )


@pytest.mark.slow
def test_cross_validation(trainable_study, trained):
    folds = trained["cross_validate_model"].result()
    patients = trainable_study.labelled.query("split_name == 'train'")
    assert len(folds) == 15 and set(folds.groupby("repeat_no").n_good.sum()) == {
        patients.outcome_binary.sum()
    }
    assert np.ptp(folds.n_good) <= 1 and np.ptp(folds.n_poor) <= 1
    np.testing.assert_allclose(
        folds[["f1_mean", "auc_std"]], [[folds.f1.mean(), folds.auc.std(ddof=0)]] * 15
    )
    assert 0.80 <= folds.f1.mean() <= 0.97 and folds.auc.mean() >= 0.90


@pytest.mark.slow
def test_logistic_hyperparameter_search(trained, out_root):
    trials = trained["tune_logistic"].result()
    (best_trial,) = trials[trials.is_best].itertuples()
    assert (
        trials.trial_no.tolist() == list(range(1, 31))
        and trials.c.max() > 1000 * trials.c.min()
    )
    assert (
        best_trial.Index == trials.mean_f1.idxmax()
        and 0.80 <= best_trial.mean_f1 <= 0.97
    )
    assert json.loads(
        (out_root / "tune_logistic" / training.SETTINGS_FILE).read_text()
    ) == {"logistic": {"c": best_trial.c}}


@pytest.mark.slow
def test_learning_curve(study):
    curve = study.run(training.training_size_curve)
    n_train = len(study.labelled.query("split_name == 'train'"))
    np.testing.assert_allclose(
        curve.n_train, np.array([0.1, 0.325, 0.55, 0.775, 1]) * 0.8 * n_train, atol=1
    )
    assert curve.valid_f1_mean.iloc[-1] >= max(curve.valid_f1_mean.iloc[0], 0.80)
    assert curve.train_f1_mean.iloc[0] > curve.valid_f1_mean.iloc[0]


@pytest.mark.slow
def test_ablation(trained):
    results = trained["feature_ablation"].result().set_index("feature_removed")
    assert results.n_inputs.to_dict() == {"NONE (baseline)": 22} | dict.fromkeys(
        ENGINEERED_FEATURES, 21
    )
    np.testing.assert_allclose(
        results.f1 + results.f1_drop, results.f1["NONE (baseline)"]
    )
    assert (
        results.f1.between(0.80, 0.97).all() and 0 < results.f1_drop.abs().max() <= 0.06
    )


@pytest.mark.slow
def test_recalibration(spark, trained, out_root):
    scores = trained["recalibrate_model"].result()
    assert (
        scores.p_final == np.where(scores.kept, scores.p_calibrated, scores.p_base)
    ).all()
    assert (
        min(
            brute_force.roc_auc(scores.outcome_binary, p)
            for p in (scores.p_base, scores.p_calibrated)
        )
        >= 0.90
    )
    errors = scores.p_calibrated - scores.outcome_binary
    assert (
        errors.groupby(np.ceil(10 * scores.p_calibrated)).transform("mean").abs().mean()
        < 0.05
    )
    assert ModelStore(
        spark, str(out_root / "recalibrate_model" / "models")
    ).names() == ["best"]
