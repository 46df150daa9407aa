import os
from pathlib import Path

import pytest

from cohortwise.operators.frames import BROADCAST_ROWS_SETTING
from cohortwise.operators.joins import TASK_ROWS_SETTING
from cohortwise.session import build_session
from tests.support import StudyDataset, session_settings, write_edge_case_tables

# Force small tables through the large-data code paths, with a session time zone far from UTC.
LARGE_DATA_SETTINGS = {
    TASK_ROWS_SETTING: "100",
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on the tables in this folder instead of the awkward ones",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "OFF",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny queries, which finish faster with the C2 JIT compiler disabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    return build_session("local[*]", settings)


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    """Run a test on both the default code path and the large-data path (sliced, with broadcasts disabled)."""
    with session_settings(
        spark, LARGE_DATA_SETTINGS if request.param == "large" else {}
    ):
        yield


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def study(spark, data_root, tmp_path_factory, pytestconfig):
    """Return a 1,000-patient dataset with hot keys, ties, missing data and edge-case values injected."""
    tables_dir = pytestconfig.getoption("--tables", None)
    return StudyDataset(
        spark,
        tables_dir
        or write_edge_case_tables(
            data_root / "sf0.001", tmp_path_factory.mktemp("awkward")
        ),
    )


@pytest.fixture(scope="session")
def trainable_study(spark, data_root):
    """Return a 10,000-patient dataset, large enough to check models against their quality targets."""
    return StudyDataset(spark, data_root / "sf0.01")
