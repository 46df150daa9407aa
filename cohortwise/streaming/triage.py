"""Maintain the latest triage entry for every patient with an intake record."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.clinical import metabolic_score
from cohortwise.functions.expressions import number
from cohortwise.operators.frames import project
from cohortwise.protocol import KEY
from cohortwise.sources.keyed_table import KeyedTable
from cohortwise.sources.outputs import OutputFolder
from cohortwise.sources.saved_models import load_linear_model
from cohortwise.streaming.runner import process_available_batches, read_landing_stream

ENHANCED_OFFER_THRESHOLD = 0.40
METABOLIC_SYNDROME_SCORE = 3


def stream_patient_triage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Score records as they arrive and keep each patient's latest entry by ``recorded_at``.

    The stream is stateless: the target table keeps the latest record regardless of arrival order.
    """
    output = OutputFolder(spark, out_dir, "triage", data_dir, landing_dir)
    records = read_landing_stream(
        spark, data_dir, "intake_records", output, landing_dir
    )
    entries = project(
        load_linear_model(spark, data_dir).score(records),
        KEY,
        "recorded_at",
        "record_id",
        "site_id",
        "p",
        metabolic_score=metabolic_score(),
        offer_enhanced=f"p < {number(ENHANCED_OFFER_THRESHOLD)}",
        needs_review=f"metabolic_score >= {METABOLIC_SYNDROME_SCORE}",
    )
    table = KeyedTable(
        spark,
        output.path("triage"),
        entries.schema,
        [KEY],
        precedence=["recorded_at", "record_id"],
    )
    process_available_batches(entries, table.upsert, output)
    return table.read().drop("recorded_at")
