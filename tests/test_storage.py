"""Tests for default output paths, interrupted overwrites and checkpoint cleanup."""

import pytest

from cohortwise.sources import storage
from cohortwise.sources.outputs import OutputFolder, read_csv


def test_default_output_folder_depends_on_job_and_input(spark, tmp_path):
    def get_default_folder(job="profile", depends_on=None):
        return OutputFolder(spark, None, job, str(tmp_path), depends_on).root

    initial_folder = get_default_folder()
    assert (
        initial_folder == get_default_folder()
        and spark.conf.get(storage.CHECKPOINT_SETTING) in initial_folder
    )
    assert initial_folder not in (
        get_default_folder(job="drift"),
        get_default_folder(depends_on="another landing folder"),
    )
    (tmp_path / "patients.parquet").touch()
    assert get_default_folder() != initial_folder


@pytest.mark.parametrize(("renames_done", "expected_rows"), [(0, 3), (1, 5)])
def test_interrupted_overwrite_reads_as_old_or_new_table(
    spark, tmp_path, renames_done, expected_rows
):
    output = OutputFolder(spark, str(tmp_path), "test")
    original_rename = storage._rename
    remaining_renames = [True] * renames_done

    def rename_or_fail(*args):
        if not remaining_renames:
            raise OSError("stopped")
        remaining_renames.pop()
        original_rename(*args)

    output.csv("table", spark.range(3))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storage, "_rename", rename_or_fail)
        output.csv("table", spark.range(5))
    assert read_csv(spark, output.path("table"), "id bigint").count() == expected_rows


def test_temporary_checkpoint_cleans_up_shuffle_and_only_its_own_files(spark):
    jvm_sc = spark.sparkContext._jsc.sc()
    folder = storage.get_shared_folder(spark)
    source_df = storage.checkpoint(spark.range(100))
    existing_names = set(storage.list_names(spark, folder))
    first_shuffle_id = jvm_sc.newShuffleId()
    with storage.temporary_checkpoint(source_df.repartition(3)) as df:
        tracker = jvm_sc.env().mapOutputTracker()
        assert not any(
            map(
                tracker.getNumAvailableOutputs,
                range(first_shuffle_id, jvm_sc.newShuffleId()),
            )
        )
        assert (
            df.count() == 100
            and set(storage.list_names(spark, folder)) - existing_names
        )
    with storage.temporary_checkpoint(source_df) as df:
        assert df.count() == 100
    assert (
        set(storage.list_names(spark, folder)) <= existing_names
        and source_df.count() == 100
    )
