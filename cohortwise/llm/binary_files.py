"""Write binary files from executors, since Spark has no built-in binary file sink.

When Arrow can access the output folder, tasks write files directly under their final names. If the file system or
credentials are available only to Hadoop, the bytes go through Spark's text writer and the files are renamed afterwards.
"""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cohortwise.sources.storage import change_suffixes, exists, full_uri, write_json

STARTED, FINISHED = "_STARTED", "_FINISHED"
# Arrow file system types that expose partially written files. Object stores only expose a file once it is closed.
_NON_ATOMIC_FILESYSTEMS = ("local", "hdfs")

FileBuilder = Callable[[Iterator[pa.RecordBatch]], Iterator[bytes]]


def write_files(
    rows: DataFrame, build_files: FileBuilder, folder: str, suffix: str, padding: str
) -> None:
    """Write the files that ``build_files`` produces for each partition to a new folder.

    A retried task overwrites the files from its previous attempt, so row order within a partition must be
    deterministic. The text writer fallback appends ``padding`` to every file, which readers of the format must ignore.
    """
    spark = rows.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} already exists.")
    write_json(spark, f"{folder}/{STARTED}", {})
    uri = full_uri(spark, folder).replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = fs.FileSystem.from_uri(uri)
        for file_index, content in enumerate(build_files(batches)):
            _write_file(
                filesystem,
                path,
                f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}{suffix}",
                content,
            )
        return iter(())

    def to_content_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"content": [content]}) for content in build_files(batches)
        )

    if _executors_can_access(spark, uri):
        rows.mapInArrow(write_partition, "content binary").write.save(
            format="noop", mode="append"
        )
    else:
        writer = (
            rows.mapInArrow(to_content_rows, "content binary")
            .selectExpr("string(content)")
            .write.mode("append")
        )
        writer.option("maxRecordsPerFile", 1).text(
            folder, compression="none", lineSep=padding
        )
        change_suffixes(spark, folder, ".txt", suffix)
    write_json(spark, f"{folder}/{FINISHED}", {})


def require_complete_write(spark: SparkSession, folder: str) -> None:
    """Raise ``OSError`` if the folder was only partially written. Folders from other tools have no markers and pass."""
    if exists(spark, f"{folder}/{STARTED}") and not exists(
        spark, f"{folder}/{FINISHED}"
    ):
        raise OSError(f"The files in {folder} are incomplete.")


def _executors_can_access(spark: SparkSession, uri: str) -> bool:
    """Check whether the marker file written through Hadoop is visible to Arrow on an executor."""

    def check_marker(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            filesystem, path = fs.FileSystem.from_uri(uri)
            marker_exists = filesystem.get_file_info(f"{path}/{STARTED}").is_file
        except (OSError, pa.ArrowException):
            marker_exists = False
        yield pa.record_batch({"is_seen": [marker_exists]})

    return (
        spark.range(0, 1, numPartitions=1)
        .mapInArrow(check_marker, "is_seen boolean")
        .collect()[0]
        .is_seen
    )


def _write_file(
    filesystem: fs.FileSystem, folder: str, name: str, content: bytes
) -> None:
    staging_name = (
        f".{name}.{uuid.uuid4().hex}"
        if filesystem.type_name in _NON_ATOMIC_FILESYSTEMS
        else name
    )
    with filesystem.open_output_stream(
        f"{folder}/{staging_name}", compression=None
    ) as stream:
        stream.write(content)
    if staging_name != name:
        filesystem.move(f"{folder}/{staging_name}", f"{folder}/{name}")
