"""Patient selection: sub-cohorts, samples, the train/test split and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.clinical import age_band, bmi_band
from cohortwise.functions.expressions import literal_list
from cohortwise.operators import sampling
from cohortwise.operators.frames import project
from cohortwise.protocol import KEY, LABEL, MEASURES_AND_COSTS, PLAUSIBLE_RANGES, SEED
from cohortwise.sources.outputs import OutputFolder
from cohortwise.sources.tables import read_split_patients, read_patients


def select_subcohort(
    spark: SparkSession,
    data_dir: str,
    arms: tuple[str, ...] = ("Enhanced", "Control"),
    ages: tuple[int, int] = PLAUSIBLE_RANGES["age"],
) -> DataFrame:
    """Return the complete cases in the given treatment arms and age range, with their age and BMI bands."""
    cohort_filter = f"treatment_arm IN ({literal_list(arms)}) AND age BETWEEN {ages[0]} AND {ages[1]}"
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in (*MEASURES_AND_COSTS, LABEL)
    )
    patients_df = read_patients(spark, data_dir).filter(
        f"{cohort_filter} AND {not_null_filter}"
    )
    return project(
        patients_df,
        KEY,
        "treatment_arm",
        LABEL,
        age_band=age_band(),
        bmi_band=bmi_band(),
    )


def sample_patients(
    spark: SparkSession, data_dir: str, size: int = 2000, seed: int = SEED
) -> DataFrame:
    """Draw two reproducible samples: ``size`` patients without replacement, and a cohort-sized bootstrap sample."""
    patients_df = project(read_patients(spark, data_dir), KEY)
    samples = {
        "without_replacement": sampling.sample_without_replacement(
            patients_df, size, seed=seed
        ),
        "with_replacement": sampling.sample_with_replacement(patients_df, seed=seed),
    }
    subsample_df, bootstrap_df = (
        df.selectExpr(f"'{name}' AS method", "draw_no", KEY)
        for name, df in samples.items()
    )
    return subsample_df.unionByName(bootstrap_df)


def stratified_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Split the labelled cohort 80/20, stratified by outcome, and save the assignments for downstream jobs."""
    split_df = sampling.stratified_split(
        project(read_patients(spark, data_dir), KEY, LABEL), seed=seed
    )
    return OutputFolder(spark, out_dir, "split", data_dir).parquet(
        "split_members.parquet", split_df
    )


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    repeats: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Assign the training patients to stratified folds, reshuffling for each repeat."""
    train_df = project(read_split_patients(spark, data_dir, "train"), KEY, LABEL)
    return project(
        sampling.stratified_folds(train_df, folds, repeats, seed=seed),
        KEY,
        "repeat_no",
        LABEL,
        "fold_no",
    )
