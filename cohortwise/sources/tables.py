"""Schemas and readers for the study's input tables, including views shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.expressions import (
    array,
    column_list,
    literal,
    literal_list,
    struct,
)
from cohortwise.operators.frames import summarize
from cohortwise.protocol import COHORT_TYPES, KEY
from cohortwise.sources.storage import recover_table

PATIENT_TYPES = {"patient_id": "bigint", "site_id": "bigint", **COHORT_TYPES}


def _to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


SCHEMAS = {
    "patients": _to_ddl(PATIENT_TYPES),
    "cohort_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "intake_records": (
        "record_id bigint, patient_id bigint, site_id bigint, recorded_at timestamp, received_at timestamp, "
        + _to_ddl(COHORT_TYPES)
    ),
    "split_members": "patient_id bigint, split_name string",
    "predictions": "patient_id bigint, model_name string, site_id bigint, p double, scored_at timestamp",
    "reported_tests": "test_id bigint, study_id bigint, hypothesis string, p_value double, detail string",
    "sites": "site_id bigint, site_name string",
    "linear_terms": (
        "term string, kind string, input_name string, category string, fill_value double, "
        "low_limit double, high_limit double, center double, spread double, coefficient double"
    ),
    "tree_nodes": (
        "node_key string, tree_no bigint, node_no bigint, is_leaf boolean, term string, "
        "threshold double, leaf_value double, cover bigint"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        recover_table(spark, table_path(data_dir, name))
    )


def read_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patients")


def read_deduplicated(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns of a table and drop redelivered rows. ``columns`` must include the table's key.

    Redeliveries are exact duplicates, so each task drops them map-side before the shuffle, however many there are.
    """
    return read_table(spark, data_dir, name).selectExpr(*columns).distinct()


def read_intake(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read deduplicated intake records with ``record_id`` and the given columns."""
    return read_deduplicated(spark, data_dir, "intake_records", ["record_id", *columns])


def read_split(
    spark: SparkSession, data_dir: str, split_name: str | None = None
) -> DataFrame:
    """Read the stored train/test assignments, optionally filtered to one split."""
    members = read_table(spark, data_dir, "split_members")
    return (
        members
        if split_name is None
        else members.filter(f"split_name = {literal(split_name)}")
    )


def read_split_patients(
    spark: SparkSession, data_dir: str, split_name: str | None = None
) -> DataFrame:
    """Read the patients assigned to a split, with their ``split_name``, optionally filtered to one split."""
    return read_patients(spark, data_dir).join(
        read_split(spark, data_dir, split_name), KEY
    )


def read_scores(
    spark: SparkSession,
    data_dir: str,
    *extra_columns: str,
    models: Sequence[str] | None = None,
) -> DataFrame:
    """Read deduplicated non-null scores (``patient_id``, ``model_name``, ``p``) for ``models``, by default all.

    Each patient's scores are aggregated into one row and then exploded. This drops duplicates before the shuffle
    and leaves the result partitioned by patient, so a join with patients does not shuffle the scores again.
    """
    scores = read_table(spark, data_dir, "predictions").filter("p IS NOT NULL")
    columns = ["p", *extra_columns]

    def build_score_struct(model: str) -> str:
        model_filter = f"FILTER (WHERE model_name = {literal(model)})"
        return struct(
            model_name=literal(model),
            **{name: f"max({name}) {model_filter}" for name in columns},
        )

    if models is None:
        scores_expr = f"collect_set(struct(model_name, {column_list(columns)}))"
    else:
        scores = scores.filter(f"model_name IN ({literal_list(models)})")
        scores_expr = array(map(build_score_struct, models))
    return (
        summarize(scores, [KEY], scores=scores_expr)
        .selectExpr(KEY, "inline_outer(scores)")
        .filter("p IS NOT NULL")
    )
