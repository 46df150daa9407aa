"""Streaming monitors for data quality, drift and deployed models. Late rows update their event-time day or week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortwise.functions.expressions import (
    array,
    literal,
    struct,
    utc_date,
    week_start,
)
from cohortwise.operators.drift import drift_from_counts, value_counts
from cohortwise.operators.frames import (
    collect_bounded,
    derive_columns,
    project,
    summarize,
)
from cohortwise.operators.metrics import F1_EXPR, confusion_count_exprs
from cohortwise.protocol import DRIFT_FEATURES, KEY, LABEL, HAS_LABEL, PLAUSIBLE_RANGES
from cohortwise.sources.keyed_table import KeyedTable
from cohortwise.sources.outputs import OutputFolder
from cohortwise.sources.storage import checkpoint
from cohortwise.sources.tables import read_patients
from cohortwise.streaming.runner import (
    process_available_batches,
    read_landing_stream,
    deduplicate_stream,
)

WEEKLY_DRIFT_SCHEMA = (
    "week_start date, feature string, n_baseline bigint, n_batch bigint, "
    "ks_statistic double, p_value double, drifted boolean, alert boolean"
)


def stream_intake_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Count missing and out-of-range values in the intake records, per day and feature."""
    output = OutputFolder(spark, out_dir, "intake-quality", data_dir, landing_dir)
    records = read_landing_stream(
        spark, data_dir, "intake_records", output, landing_dir
    )
    records = project(
        records, "record_id", *PLAUSIBLE_RANGES, record_date=utc_date("recorded_at")
    )
    feature_stats = array(
        struct(
            feature=literal(name),
            n_records="count(*)",
            n_missing=f"count_if({name} IS NULL)",
            n_below=f"count_if({name} < {literal(low)})",
            n_above=f"count_if({name} > {literal(high)})",
        )
        for name, (low, high) in PLAUSIBLE_RANGES.items()
    )
    daily_stats = summarize(
        deduplicate_stream(records, ["record_id"]),
        ["record_date"],
        features=feature_stats,
    )
    updates = daily_stats.selectExpr("record_date", "inline(features)")
    table = KeyedTable(
        spark, output.path("daily_quality"), updates.schema, ["record_date", "feature"]
    )
    process_available_batches(updates, table.upsert, output)
    return table.read()


def stream_model_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Track each deployed model's scoring failures, confusion counts, F1 and Brier score per day."""
    output = OutputFolder(spark, out_dir, "model-monitor", data_dir, landing_dir)
    scores = read_landing_stream(spark, data_dir, "predictions", output, landing_dir)
    scores = project(scores, KEY, "model_name", "p", score_date=utc_date("scored_at"))
    outcomes = project(read_patients(spark, data_dir).filter(HAS_LABEL), KEY, LABEL)
    daily_metrics = summarize(
        deduplicate_stream(scores, ["model_name", KEY]).join(outcomes, KEY, "left"),
        ["model_name", "score_date"],
        n_scores="count(*)",
        n_failed="count_if(p IS NULL)",
        mean_p="avg(p)",
        **confusion_count_exprs(),
        f1=F1_EXPR,
        brier=f"avg(pow(p - {LABEL}, 2))",
    )
    table = KeyedTable(
        spark,
        output.path("daily_metrics"),
        daily_metrics.schema,
        ["model_name", "score_date"],
    )
    process_available_batches(daily_metrics, table.upsert, output)
    return table.read()


def stream_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Test each week's intake records for drift from the baseline cohort.

    The stream maintains a count per week, feature and value. After each micro-batch, only the weeks whose
    counts changed are retested, using the counts alone.
    """
    output = OutputFolder(spark, out_dir, "drift-monitor", data_dir, landing_dir)
    records = read_landing_stream(
        spark, data_dir, "intake_records", output, landing_dir
    )
    records = project(
        records,
        "record_id",
        *DRIFT_FEATURES,
        week_start=week_start(utc_date("recorded_at")),
    )
    counts = value_counts(
        deduplicate_stream(records, ["record_id"]), DRIFT_FEATURES, ["week_start"]
    )
    counts = derive_columns(counts, cell="struct(feature, value)")

    baseline = checkpoint(value_counts(read_patients(spark, data_dir), DRIFT_FEATURES))
    weekly_counts = KeyedTable(
        spark, output.path("weekly_counts"), counts.schema, ["week_start", "cell"]
    )
    weekly_drift = KeyedTable(
        spark,
        output.path("weekly_drift"),
        StructType.fromDDL(WEEKLY_DRIFT_SCHEMA),
        ["week_start", "feature"],
    )

    def update_drift(changed_counts: DataFrame) -> None:
        upserted = weekly_counts.upsert(changed_counts)
        weeks = [
            f"DATE'{week}'"
            for (week,) in collect_bounded(
                project(upserted, "week_start").distinct(), "weeks"
            )
        ]
        if weeks:
            current_counts = weekly_counts.read().filter(
                f"week_start IN ({', '.join(weeks)})"
            )
            weekly_baseline = derive_columns(
                baseline, week_start=f"explode({array(weeks)})"
            )
            weekly_drift.upsert(
                drift_from_counts(weekly_baseline, current_counts, ["week_start"])
            )

    process_available_batches(counts, update_drift, output)
    return weekly_drift.read()
