"""Upserts into plain Parquet, for clusters without a transactional table format."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortwise.functions.expressions import column_list, quote
from cohortwise.operators.frames import project, create_local_table, summarize
from cohortwise.sources.storage import list_names, write_json

COMPACTION_THRESHOLD = 16
_VERSION_PATTERN = re.compile(r"(\d{10})-(snapshot|changes)")


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per non-null key.

    Each write goes to a new version folder and is committed by a marker file, so an interrupted write
    leaves the table unchanged. An upsert writes only its own rows: readers merge the changes into the
    latest snapshot, and the table is compacted into a new snapshot every ``COMPACTION_THRESHOLD`` upserts.
    Versions older than the latest snapshot are never read again and may be expired.

    For each key, the row with the highest ``precedence`` values is kept, and ties go to the latest write.
    ``sticky`` columns instead keep their maximum value across all of the key's rows.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    sticky: Sequence[str] = ()

    def exists(self) -> bool:
        return bool(self._live_versions())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, whose keys must be unique."""
        self._write(rows, "snapshot")

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert ``rows`` and return them as written. This operation is idempotent."""
        version = self._write(rows, "changes")
        if len(self._live_versions()) > COMPACTION_THRESHOLD:
            self.compact()
        return self._read([version]).drop("_version")

    def compact(self) -> None:
        self.replace(self.read())

    def read(self) -> DataFrame:
        versions = self._live_versions()
        snapshot = self._read([name for name in versions if name.endswith("snapshot")])
        changes = self._read([name for name in versions if name.endswith("changes")])
        if changes is None:
            current = (
                create_local_table(self.spark, [], self.schema)
                if snapshot is None
                else snapshot
            )
        elif snapshot is None:
            current = self._winners(changes)
        else:
            keys = list(self.keys)
            changed_keys = project(changes, *keys).distinct()
            candidates = snapshot.join(changed_keys, keys, "left_semi").unionByName(
                changes
            )
            current = (
                snapshot.join(changed_keys, keys, "left_anti")
                .drop("_version")
                .unionByName(self._winners(candidates))
            )
        return project(current, *self.schema.names)

    def _winners(self, rows: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self.schema.names if name not in (*self.keys, *self.sticky)
        ]
        latest_expr = f"max_by(struct({column_list(value_columns)}), struct({column_list([*self.precedence, '_version'])}))"
        merged = summarize(
            rows,
            self.keys,
            _winner=latest_expr,
            **{name: f"max({quote(name)})" for name in self.sticky},
        )
        return merged.selectExpr(*map(quote, (*self.keys, *self.sticky)), "_winner.*")

    def _live_versions(self) -> list[str]:
        """Return the committed version folders, starting from the latest snapshot."""
        versions = []
        for name in list_names(self.spark, self.folder):
            version = name.removesuffix(".done")
            if version != name and _VERSION_PATTERN.fullmatch(version):
                versions = (
                    [version] if version.endswith("snapshot") else [*versions, version]
                )
        return versions

    def _read(self, versions: list[str]) -> DataFrame | None:
        if not versions:
            return None
        storage_schema = StructType(
            [*self.schema, *StructType.fromDDL("_version bigint")]
        )
        return self.spark.read.schema(storage_schema).parquet(
            *(f"{self.folder}/{name}" for name in versions)
        )

    def _write(self, rows: DataFrame, version_type: str) -> str:
        matches = (
            _VERSION_PATTERN.match(name) for name in list_names(self.spark, self.folder)
        )
        next_version = max((int(match[1]) for match in matches if match), default=0) + 1
        name = f"{next_version:010d}-{version_type}"
        project(rows, *self.schema.names, _version=f"{next_version}L").write.parquet(
            f"{self.folder}/{name}"
        )
        write_json(self.spark, f"{self.folder}/{name}.done", {"version": next_version})
        return name
