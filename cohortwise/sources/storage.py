"""Shared storage, reliable checkpoints, safe table overwrites and small JSON files, on any Hadoop file system."""

import atexit
import json
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from cohortwise.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BACKUP_DIR = "_superseded"
_VERSION_PATTERN = re.compile(r"v(\d{6})(\.done)?")
_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_SETTING, None)
                or _get_local_temp_folder(spark)
            )
    return sc.getCheckpointDir()


def _get_local_temp_folder(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="cohortwise-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def temporary_checkpoint(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint a DataFrame, clean up its upstream shuffle files immediately, and delete the checkpoint on exit.

    Any derived result that is needed later must be materialized before the context exits.
    """
    checkpointed = checkpoint(rows)
    try:
        rows.rdd.cleanShuffleDependencies(blocking=True)
        yield checkpointed
    finally:
        spark = rows.sparkSession
        drop_checkpoint(
            spark,
            RDD(checkpointed._jdf.logicalPlan().rdd().toJavaRDD(), spark.sparkContext),
        )


def checkpoint_without_stats(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and discard the optimizer's size statistics.

    Joins multiply size estimates, so in a loop their digit count grows exponentially until planning takes minutes.
    """
    jdf = checkpoint(rows)._jdf
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def drop_checkpoint(spark: SparkSession, stored: RDD) -> None:
    """Delete an RDD's checkpoint files, if any. A long loop would otherwise retain every iteration's state."""
    if checkpoint_path := stored.getCheckpointFile():
        fs, hadoop_path = _resolve_hadoop_path(spark, checkpoint_path)
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, with the scheme and host that this session resolves it to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_file_statuses(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """Return the path, size and modification time of each folder entry. Rewriting a table there changes the result."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        (status.getPath().toString(), status.getLen(), status.getModificationTime())
        for status in statuses
    )


def fingerprint_tables(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of every file in the given tables, regardless of partitioning."""
    files = spark.read.load(
        [recover_table(spark, path) for path in paths],
        "binaryFile",
        recursiveFileLookup=True,
    )
    digest = "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    return files.selectExpr(f"concat_ws('-', count(*), {digest})").first()[0]


def replace_table(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Create or replace the table at ``path`` using ``write``, keeping a backup of any existing table.

    The old table stays readable until the new one is fully staged. It is then moved to a sibling ``_superseded``
    folder, so a failed run or a wrong output path loses no data. Readers should call ``recover_table`` on the path.
    """
    if not exists(spark, recover_table(spark, path)):
        write(path)
        return
    parent, _, name = path.rpartition("/")
    version = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    staging_path = f"{parent}/_staging-{version}"
    backup_path = f"{parent}/{BACKUP_DIR}/{version}"
    write(staging_path)
    _rename(spark, path, backup_path)
    _rename(spark, staging_path, path)


def recover_table(spark: SparkSession, path: str) -> str:
    """Complete any replacement that was interrupted after the old table was backed up, and return ``path``."""
    if not exists(spark, path):
        parent, _, name = path.rpartition("/")
        backups = list_names(spark, f"{parent}/{BACKUP_DIR}")
        latest = max(
            (version for version in backups if version.rpartition("-")[0] == name),
            default=None,
        )
        if latest and exists(spark, f"{parent}/_staging-{latest}"):
            _rename(spark, f"{parent}/_staging-{latest}", path)
    return path


def publish_version(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> None:
    """Populate a new version folder using ``write``, then commit it as the ``latest_version`` with a marker file.

    Nothing is overwritten or renamed, so an interrupted write leaves the previous version intact and current.
    """
    matches = filter(None, map(_VERSION_PATTERN.fullmatch, list_names(spark, folder)))
    version_path = (
        f"{folder}/v{max((int(match[1]) for match in matches), default=0) + 1:06d}"
    )
    write(version_path)
    write_json(spark, f"{version_path}.done", {})


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the latest folder committed by ``publish_version``, or None if there is none."""
    committed = [
        match[1]
        for match in map(_VERSION_PATTERN.fullmatch, list_names(spark, folder))
        if match and match[2]
    ]
    return f"{folder}/v{max(committed)}" if committed else None


def change_suffixes(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change the suffix of newly written files from ``old`` to ``new`` to match their format. Skip empty files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        path = status.getPath().toString()
        if path.endswith(old) and status.getLen():
            _rename(spark, path, path.removesuffix(old) + new)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    (fs, source), (_, target) = _resolve_hadoop_path(spark, old), _resolve_hadoop_path(
        spark, new
    )
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"Could not rename {old} to {new}.")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small object, such as settings or model parameters, to a single JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    encoded = json.dumps(content, indent=1, default=np.ndarray.tolist).encode()
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(encoded)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"Nothing is saved at {path}.")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
