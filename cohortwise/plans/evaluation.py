"""Jobs that score patients with saved models and evaluate saved and deployed models against observed outcomes."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.clinical import audited_subgroups
from cohortwise.functions.expressions import number, over
from cohortwise.models.outcome_model import ModelStore, score_vectors
from cohortwise.operators import metrics
from cohortwise.operators.calibration import IsotonicMaps, calibration_verdicts
from cohortwise.operators.frames import (
    broadcast_if_small,
    derive_columns,
    project,
    spread,
)
from cohortwise.protocol import KEY, LABEL, HAS_LABEL
from cohortwise.sources.outputs import OutputFolder
from cohortwise.sources.saved_models import load_linear_model, load_tree_model
from cohortwise.sources.storage import checkpoint
from cohortwise.sources.tables import (
    read_split_patients,
    read_patients,
    read_scores,
    read_table,
)

_MODEL_KEYS = ["model_name"]


def _read_labelled_scores(
    spark: SparkSession, data_dir: str, *more_columns: str, side: str | None = "test"
) -> DataFrame:
    """Join logged scores to the labelled patients in the given split (the test split by default)."""
    patients = (
        read_split_patients(spark, data_dir, side).filter(HAS_LABEL).drop("site_id")
    )
    return read_scores(spark, data_dir, *more_columns).join(patients, KEY)


def score_cohort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every patient with the saved linear and tree models, and write the scored table."""
    linear_model = load_linear_model(spark, data_dir)
    patients = linear_model.with_features(
        linear_model.score(spread(read_patients(spark, data_dir)))
    )
    wide_scores_df = score_vectors(
        project(patients, KEY, "p", "features"),
        load_tree_model(spark, data_dir, linear_model),
        "p_trees",
    )
    scores_df = wide_scores_df.selectExpr(
        KEY, "stack(2, 'linear', p, 'trees', p_trees) AS (model_name, p)"
    )
    predictions_df = derive_columns(
        scores_df,
        predicted=metrics.predicted_class_expr(),
        decision=metrics.decision_label_expr(),
    )
    return OutputFolder(spark, out_dir, "score", data_dir).parquet(
        "scores", predictions_df
    )


def evaluate_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the evaluation job: evaluate a saved model on its train and test splits and flag overfitting.

    Uses the best model saved in ``model_dir`` if given, otherwise the saved linear model with the stored split.
    """
    if model_dir:
        store = ModelStore(spark, model_dir)
        model = store.load()
        split_df = read_patients(spark, data_dir).join(store.split(), KEY)
    else:
        model = load_linear_model(spark, data_dir)
        split_df = read_split_patients(spark, data_dir)
    return write_evaluation_tables(
        model.score(split_df), OutputFolder(spark, out_dir, "evaluate", data_dir)
    )


def write_evaluation_tables(scored_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write and return per-split metrics; also write the test confusion matrix, ROC points and classification report."""
    split_keys = ["split_name"]
    test_filter = "split_name = 'test'"
    counts_df = metrics.score_counts(scored_df.filter(HAS_LABEL), split_keys)
    train_f1, test_f1 = (
        f"max(IF(split_name = '{name}', f1, NULL)) {over()}"
        for name in ("train", "test")
    )
    overfit_expr = f"{train_f1} - {test_f1} > {number(metrics.OVERFIT_DROP)}"
    metrics_df = checkpoint(
        derive_columns(
            metrics.metrics_from_counts(counts_df, split_keys), overfit=overfit_expr
        )
    )
    tables = {
        "metrics": lambda: metrics_df,
        "confusion_matrix": lambda: project(
            metrics_df.filter(test_filter), *split_keys, "tn", "fp", "fn", "tp"
        ),
        "roc_points": lambda: metrics.roc_curve_from_counts(
            counts_df.filter(test_filter), split_keys
        ),
        "class_report": lambda: metrics.classification_report(
            metrics_df.filter(test_filter), split_keys
        ),
    }
    return output.csv_tables(tables)["metrics"]


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed models on all test metrics and flag the best model."""
    return metrics.leaderboard(_read_labelled_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's confusion matrix, precision, recall and F1 on the test split."""
    return metrics.confusion(_read_labelled_scores(spark, data_dir), _MODEL_KEYS)


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's full ROC curve on the test split."""
    return metrics.roc_curve(_read_labelled_scores(spark, data_dir), _MODEL_KEYS)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each deployed model's predicted probabilities with the observed rate of good outcomes, in ten bins."""
    return metrics.calibration_curve(
        _read_labelled_scores(spark, data_dir), _MODEL_KEYS
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each deployed model's per-class precision, recall and F1, with their averages and accuracy."""
    return metrics.classification_report(confusion_matrix(spark, data_dir), _MODEL_KEYS)


def cost_optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's misclassification cost at every decision threshold and flag the minimum."""
    return metrics.threshold_costs(
        _read_labelled_scores(spark, data_dir), _MODEL_KEYS
    ).drop("n", "tp")


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each deployed model by sex, arm, age band and BMI band, flagging subgroups where it underperforms."""
    subgroups_df = metrics.metrics_by_subgroup(
        _read_labelled_scores(spark, data_dir), _MODEL_KEYS, audited_subgroups()
    )
    return subgroups_df.drop("tn", "fp", "fn", "tp", "ece")


def subgroup_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each deployed model's calibration in every sex, arm and age band with more than 20 patients."""
    dimensions = {
        name: subgroup
        for name, subgroup in audited_subgroups().items()
        if name != "BMI"
    }
    subgroups_df = metrics.metrics_by_subgroup(
        _read_labelled_scores(spark, data_dir), _MODEL_KEYS, dimensions, more_than=20
    )
    output_columns = (*_MODEL_KEYS, "dimension", "subgroup", "n", "f1", "brier", "ece")
    return project(
        subgroups_df,
        *output_columns,
        well_calibrated=f"ece < {number(metrics.ECE_LIMIT)}",
    )


def fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each deployed model at its cost-optimal threshold for F1 disparities across subgroups."""
    audit_df = metrics.fairness_at_best_threshold(
        _read_labelled_scores(spark, data_dir), _MODEL_KEYS, audited_subgroups()
    )
    return project(
        audit_df,
        *_MODEL_KEYS,
        "dimension",
        "threshold",
        "n_groups",
        "min_f1",
        "max_f1",
        "gap_pct",
        "passed",
    )


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each deployed model's train and test metrics to detect overfitting."""
    scores_df = _read_labelled_scores(spark, data_dir, side=None).filter(
        "split_name IN ('train', 'test')"
    )
    return metrics.overfit_gaps(
        metrics.model_metrics(scores_df, [*_MODEL_KEYS, "split_name"]), _MODEL_KEYS
    )


def model_metrics_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each deployed model by requesting site, flagging sites well below its overall performance."""
    site_metrics_df = metrics.metrics_by_unit(
        _read_labelled_scores(spark, data_dir, "site_id"), _MODEL_KEYS, "site_id"
    )
    with_sites_df = site_metrics_df.join(
        read_table(spark, data_dir, "sites"), "site_id", "left"
    )
    return project(
        with_sites_df,
        *_MODEL_KEYS,
        "site_id",
        "site_name",
        "n",
        "f1",
        "auc_roc",
        "brier",
        "f1_gap",
        "disparity",
    )


def approximate_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC (within 0.001) and average precision (within 0.005) over the whole score log."""
    scores_df = read_scores(spark, data_dir).join(
        read_patients(spark, data_dir).filter(HAS_LABEL), KEY
    )
    return metrics.binned_ranking_metrics(scores_df, _MODEL_KEYS)


def calibrate_logged_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Calibrate the deployed models' test probabilities with isotonic regression fitted on their training scores.

    The calibrators are saved for reuse. ``kept`` is true if a model needed calibration and was improved by it.
    """
    scores_df = checkpoint(
        project(
            _read_labelled_scores(spark, data_dir, side=None),
            *_MODEL_KEYS,
            KEY,
            "split_name",
            LABEL,
            "p",
        )
    )
    calibrators = IsotonicMaps.fit(
        scores_df.filter("split_name = 'train'"), _MODEL_KEYS
    )
    calibrators.save(spark, OutputFolder(spark, out_dir, "calibrate", data_dir).root)
    calibrated_df = calibrators.transform(
        scores_df.filter("split_name = 'test'")
    ).filter("calibrated_p IS NOT NULL")
    decisions_df = broadcast_if_small(calibration_verdicts(calibrated_df, _MODEL_KEYS))
    return project(
        calibrated_df.join(decisions_df, _MODEL_KEYS),
        *_MODEL_KEYS,
        KEY,
        "p",
        "calibrated_p",
        "kept",
    )
