"""Tests that streaming results match batch results despite out-of-order data and mid-batch failures."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortwise.sources.keyed_table import KeyedTable
from cohortwise.sources.tables import read_table, table_path
from cohortwise.statements import load_sql
from cohortwise.streaming import monitors, triage
from tests.support import assert_same_rows, session_settings, to_pandas

STREAMS = [
    (triage.stream_patient_triage, "intake_records"),
    (monitors.stream_intake_quality, "intake_records"),
    (monitors.stream_drift_monitor, "intake_records"),
    (monitors.stream_model_monitor, "predictions"),
]


@pytest.mark.parametrize(("stream", "table"), STREAMS)
def test_restart_does_not_lose_or_duplicate_rows(
    study, spark, tmp_path, monkeypatch, stream, table
):
    source_table = pq.read_table(f"{study.folder}/{table}.parquet")
    first_indices, second_indices = np.array_split(
        np.random.default_rng(0).permutation(len(source_table)), 2
    )
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(self, batch):
        original_upsert(self, batch)
        raise OSError("stopped before the batch was acknowledged")

    settings = {
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "2",
    }
    with session_settings(spark, settings):
        pq.write_table(source_table.take(first_indices), landing_dir / "first.parquet")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="acknowledged"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            study.run(stream, output_dir, landing_dir)
        pq.write_table(
            source_table.take(np.concatenate([second_indices, first_indices[:50]])),
            landing_dir / "second.parquet",
        )
        assert_same_rows(
            study.run(stream, output_dir, landing_dir),
            study.sql(load_sql(stream.__name__)),
        )


@pytest.mark.parametrize("files", [1, 6])
def test_backfill_runs_in_multiple_batches_and_is_idempotent(
    study, spark, tmp_path, files
):
    for table, n_partitions in (("intake_records", files), ("linear_terms", 1)):
        read_table(spark, study.folder, table).repartition(n_partitions).write.parquet(
            table_path(tmp_path, table)
        )
    output_dir = tmp_path / "output"
    for _ in range(2):
        actual = to_pandas(
            triage.stream_patient_triage(spark, str(tmp_path), str(output_dir))
        )
        assert_same_rows(actual, study.sql(load_sql("stream_patient_triage")))
        assert len(list((output_dir / "triage").glob("*-changes"))) == 3
    assert (output_dir / "deliveries").exists() == (files == 1)
