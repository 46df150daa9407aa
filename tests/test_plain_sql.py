"""Tests that query results match their reference SQL statements."""

import pytest

from cohortwise.jobs import JOBS
from cohortwise.statements import load_sql
from tests.support import StudyDataset, assert_same_rows, write_tables


@pytest.fixture(scope="module")
def results(study, request, tmp_path_factory):
    """Run the queries selected in this pytest session and return their results."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    return study.run_all(
        [JOBS[name] for name in reversed(job_names)], tmp_path_factory.mktemp("results")
    )


def assert_results_match(actual, expected):
    assert list(actual.columns) == list(expected.columns)
    assert len(expected) > 0
    assert_same_rows(actual, expected)


def test_confusion_matrix_matches_sql_with_many_models(study, spark, tmp_path):
    table_overrides = {
        "predictions": "SELECT * REPLACE (model_name || patient_id % 20 AS model_name) FROM source"
    }
    many_models_study = StudyDataset(
        spark, write_tables(study.folder, tmp_path, table_overrides)
    )
    assert_results_match(
        many_models_study.run(JOBS["confusion_matrix"]),
        many_models_study.sql(load_sql("confusion_matrix")),
    )
