"""Write result tables as CSV with headers, nested JSON or Parquet, so that they round-trip losslessly."""

import hashlib
import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortwise.session import run_concurrently
from cohortwise.sources.storage import (
    list_file_statuses,
    recover_table,
    replace_table,
    get_shared_folder,
    write_json,
)

log = logging.getLogger(__name__)

OUTPUT_ROOT_SETTING = "spark.cohortwise.outputRoot"

# RFC 4180 quoting, with whitespace preserved as part of the value.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, multiline: bool = True
) -> DataFrame:
    """Read CSV with a header, failing on a header mismatch or a malformed row.

    Empty fields and NaNs are read as null, while quoted empty strings are preserved. Disable ``multiline``
    if no field spans multiple lines, so that Spark can split large files.
    """
    strict_options = {"enforceSchema": False, "mode": "FAILFAST", "nullValue": "\0"}
    df = spark.read.csv(
        recover_table(spark, path),
        schema,
        multiLine=multiline,
        **strict_options,
        **_CSV_OPTIONS,
    )
    return df.replace(float("nan"), None)


class OutputFolder:
    """The output folder for a job's named tables. Writing to an existing name overwrites only that table.

    If ``root`` is not given, the path is derived from the job name, the current tables in ``data_dir`` and
    ``depends_on``. An identical call therefore resumes or overwrites its previous run, while changed inputs
    get a new folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        job: str,
        data_dir: str = "",
        depends_on: Any = None,
    ):
        self.spark = spark
        self.root = (
            str(root) if root else _default_folder(spark, job, data_dir, depends_on)
        )
        log.info("The results of %s are in %s.", job, self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def within(self, name: str) -> Self:
        return type(self)(self.spark, self.path(name), name)

    def csv(self, name: str, rows: DataFrame) -> None:
        replace_table(
            self.spark, self.path(name), partial(rows.write.csv, **_CSV_OPTIONS)
        )

    def csv_tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently, and return the built DataFrames by name."""

        def build_and_write(name: str) -> DataFrame:
            df = builders[name]()
            self.csv(name, df)
            return df

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, [partial(build_and_write, name) for name in builders]
                ),
            )
        )

    def json(self, name: str, rows: DataFrame) -> None:
        replace_table(self.spark, self.path(name), rows.write.json)

    def parquet(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute it."""
        replace_table(self.spark, self.path(name), rows.write.parquet)
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def document(self, name: str, content: Any) -> None:
        write_json(self.spark, self.path(name), content)


def _default_folder(
    spark: SparkSession, job: str, data_dir: str, depends_on: Any
) -> str:
    root = (
        spark.conf.get(OUTPUT_ROOT_SETTING, None)
        or f"{get_shared_folder(spark).rpartition('/')[0]}/results"
    )
    inputs = repr(
        (list_file_statuses(spark, str(data_dir)) if data_dir else [], depends_on)
    )
    return f"{root}/{job}-{hashlib.sha256(inputs.encode()).hexdigest()[:12]}"
