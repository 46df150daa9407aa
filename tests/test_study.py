"""Tests for running study jobs from the command line."""

import json

import pandas as pd
import pytest

from cohortwise.__main__ import main
from cohortwise.jobs import JOBS
from cohortwise.statements import load_sql
from tests.support import assert_same_rows, to_pandas


def test_cli_runs_report_and_writes_output(study, tmp_path, capsys):
    main(["cost_per_success", study.folder, "--out", str(tmp_path)])
    assert "Enhanced" in capsys.readouterr().out
    assert_same_rows(
        pd.read_parquet(tmp_path / "cost_per_success.parquet"),
        study.sql(load_sql("cost_per_success")),
    )


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)
