"""Jobs for data cleaning, feature engineering and building the model matrix."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.expressions import count_true
from cohortwise.models.oversampling import smote
from cohortwise.models.preparation import PRESETS, Preparation
from cohortwise.operators.cleaning import (
    MedianModeImputer,
    Standardizer,
    Winsorizer,
    clip,
)
from cohortwise.operators.dependence import screen
from cohortwise.operators.encoding import CategoryEncoder
from cohortwise.operators.features import (
    FeatureEngineer,
    with_engineered_features,
    with_equal_weight_risk,
)
from cohortwise.operators.frames import derive_columns, project
from cohortwise.operators.imputation import ChainedImputer
from cohortwise.operators.ordering import percentile_rank
from cohortwise.operators.profiling import describe
from cohortwise.operators.stage import Stage
from cohortwise.protocol import (
    CATEGORICALS,
    ENGINEERED_FEATURES,
    KEY,
    LABEL,
    HAS_LABEL,
    MEASURES,
    MODEL_INPUTS,
    PLAUSIBLE_RANGES,
)
from cohortwise.session import run_concurrently
from cohortwise.sources.outputs import OutputFolder
from cohortwise.sources.saved_models import load_linear_model
from cohortwise.sources.storage import checkpoint
from cohortwise.sources.tables import read_intake, read_split_patients, read_patients

_NUMERIC_INPUTS = (*MEASURES, "treatment_cost")


def _save_stage[S: Stage](
    stage: S, spark: SparkSession, data_dir: str, out_dir: str | None
) -> S:
    """Save and return a fitted stage, so it can be restored with ``load`` and applied to new data."""
    stage.save(spark, OutputFolder(spark, out_dir, type(stage).__name__, data_dir).root)
    return stage


def impute_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures from the patient's other measures by chained regression."""
    patients = read_patients(spark, data_dir)
    null_count_expr = count_true(f"{name} IS NULL" for name in MEASURES)
    imputed_df = ChainedImputer.fit(patients, MEASURES).transform(
        derive_columns(patients, n_gaps=null_count_expr)
    )
    return project(imputed_df, KEY, *MEASURES, n_filled=f"n_gaps - {null_count_expr}")


def impute_median_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ``ldl`` and ``exercise_freq`` with their medians, and categorical columns with their modes."""
    numeric_columns = ("ldl", "exercise_freq")
    patients = project(
        read_patients(spark, data_dir), KEY, *numeric_columns, *CATEGORICALS
    )
    return MedianModeImputer.fit(patients, numeric_columns, CATEGORICALS).transform(
        patients
    )


def clip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip implausible measures to their clinical limits instead of dropping the patient."""
    return clip(project(read_patients(spark, data_dir), KEY, *PLAUSIBLE_RANGES))


def winsorize_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save 1st and 99th percentile bounds on the baseline cohort, and clip intake records to them."""
    winsorizer = _save_stage(
        Winsorizer.fit(read_patients(spark, data_dir), _NUMERIC_INPUTS),
        spark,
        data_dir,
        out_dir,
    )
    return winsorizer.transform(read_intake(spark, data_dir, _NUMERIC_INPUTS))


def standardize_measures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize the ten measures to zero mean and unit variance, and save the fitted standardizer."""
    patients = project(read_patients(spark, data_dir), KEY, *MEASURES)
    return _save_stage(
        Standardizer.fit(patients, MEASURES), spark, data_dir, out_dir
    ).transform(patients)


def encode_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a category encoder on the baseline cohort, and encode intake records as indicator columns."""
    encoder = _save_stage(
        CategoryEncoder.fit(read_patients(spark, data_dir), CATEGORICALS),
        spark,
        data_dir,
        out_dir,
    )
    return encoder.transform(read_intake(spark, data_dir, CATEGORICALS)).drop(
        *CATEGORICALS
    )


def engineer_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the feature job: derive the eight clinical features and write them with their univariate screening results."""
    output = OutputFolder(spark, out_dir, "features", data_dir)
    engineered_df = output.parquet(
        "engineered.parquet", with_engineered_features(read_patients(spark, data_dir))
    )
    tables = {
        "engineered": lambda: engineered_df,
        "univariate_screen": lambda: screen(engineered_df, ENGINEERED_FEATURES),
    }
    output.csv_tables(tables)
    return project(engineered_df, KEY, *ENGINEERED_FEATURES)


def univariate_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the engineered features by their univariate association with the outcome."""
    return screen(
        with_engineered_features(read_patients(spark, data_dir)), ENGINEERED_FEATURES
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the engineered features (missing values, moments, min/max, quartiles) to catch implausible inputs."""
    engineered_df = with_engineered_features(read_patients(spark, data_dir))
    return describe(
        checkpoint(project(engineered_df, *ENGINEERED_FEATURES)), ENGINEERED_FEATURES
    )


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 22 model inputs and the label for the stored train and test splits, excluding costs that leak the label.

    Feature statistics are fitted on the training split only.
    """
    feature_engineer = FeatureEngineer.fit(
        read_split_patients(spark, data_dir, "train")
    )
    return project(
        feature_engineer.transform(read_split_patients(spark, data_dir)),
        KEY,
        "split_name",
        *MODEL_INPUTS,
        LABEL,
    )


def engineer_intake_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save feature statistics on the baseline cohort, and derive the eight features for intake records."""
    feature_engineer = _save_stage(
        FeatureEngineer.fit(read_patients(spark, data_dir)), spark, data_dir, out_dir
    )
    intake_df = read_intake(spark, data_dir, (*_NUMERIC_INPUTS, "smoking_status"))
    return project(
        feature_engineer.transform(intake_df), "record_id", *ENGINEERED_FEATURES
    )


def clean_and_engineer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the preprocessing job: impute, clip to plausible ranges, derive the features and write the result."""
    patients = read_patients(spark, data_dir)
    cleaned_df = checkpoint(
        clip(ChainedImputer.fit(patients, MEASURES).transform(patients)).drop(
            "n_clipped"
        )
    )
    processed_df = with_engineered_features(cleaned_df)
    OutputFolder(spark, out_dir, "preprocess", data_dir).csv("processed", processed_df)
    return project(
        processed_df,
        KEY,
        *MEASURES,
        "smoking_status",
        "treatment_cost",
        *ENGINEERED_FEATURES,
    )


def risk_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's equal-weight cardiovascular risk and its percentile rank within the cohort and their site."""
    risk_column = "equal_weight_risk"
    risk_df = project(
        with_equal_weight_risk(read_patients(spark, data_dir)),
        KEY,
        "site_id",
        risk_column,
    )
    ranked_df = percentile_rank(
        risk_df, risk_column, cohort_percentile=[], site_percentile=["site_id"]
    )
    return project(ranked_df, *risk_df.columns, "cohort_percentile", "site_percentile")


def model_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the feature vectors for each preset, fitting all statistics on the training split only.

    Each fitted preprocessor is saved under its preset's name, along with the feature name for each vector index.
    """
    output = OutputFolder(spark, out_dir, "model-matrix", data_dir)
    split_df = project(
        read_split_patients(spark, data_dir),
        KEY,
        "split_name",
        *_NUMERIC_INPUTS,
        *CATEGORICALS,
    )
    split_df = checkpoint(split_df)

    def build_matrix(preset: str) -> DataFrame:
        preprocessor = Preparation.fit(split_df.filter("split_name = 'train'"), preset)
        preprocessor.save(spark, output.path(preset))
        output.csv(f"{preset}/positions", preprocessor.positions())
        matrix_df = preprocessor.transform(split_df)
        return matrix_df.selectExpr(
            f"'{preset}' AS preset", KEY, "split_name", "numbers", "indicators"
        )

    full_df, basic_df = run_concurrently(
        spark, [partial(build_matrix, preset) for preset in PRESETS]
    )
    return full_df.unionByName(basic_df)


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic minority-class rows with SMOTE to balance the training split."""
    train_df = load_linear_model(spark, data_dir).with_features(
        read_split_patients(spark, data_dir, "train").filter(HAS_LABEL)
    )
    return smote(
        checkpoint(project(train_df, KEY, LABEL, "features"))
    ).withColumnRenamed("features", "term_values")
