"""Tests for CSV upload parsing, nested JSON flattening, table writes and the shared checkpoint directory."""

import csv
import json
import os
from fractions import Fraction
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from cohortwise.operators.frames import derive_columns, create_local_table
from cohortwise.sources.keyed_table import KeyedTable
from cohortwise.sources.outputs import OutputFolder, read_csv
from cohortwise.sources.reported_tests import flatten_pairs, parse_details
from cohortwise.sources.storage import BACKUP_DIR, get_shared_folder
from cohortwise.sources.tables import PATIENT_TYPES, SCHEMAS
from cohortwise.sources.uploads import classify_lines
from tests.support import assert_same_rows, to_pandas

# Synthetic patient record.
DEFAULT_CELLS = dict(
    zip(
        PATIENT_TYPES,
        "7,1,55,Male,175,82,135,85,6.2,120,72,1.1,Never,3,Standard,1,5000,1,2".split(
            ","
        ),
    )
)


def make_csv_line(**overrides):
    return ",".join((DEFAULT_CELLS | overrides).values())


def classify_texts(spark, texts):
    lines_df = create_local_table(
        spark,
        [(line_no, "f", line_no, text) for line_no, text in enumerate(texts, 1)],
        SCHEMAS["cohort_lines"],
    )
    return sorted(classify_lines(lines_df).collect(), key=lambda row: row.line_id)


def test_parses_csv_fields_exactly(spark):
    cases = [
        ("sex", '"a ""b"", c"', 'a "b", c'),
        ("sex", " male ", " male "),
        ("sex", '"NA"', None),
        ("sex", '""', None),
        ("sex", "NULL", "NULL"),
        ("sex", '"' + 'x"",' * 20_000 + '"', 'x",' * 20_000),
        ("age", "+007", 7),
        ("age", "N/A", None),
        ("ldl", '"-1.2e2"', -120.0),
        ("ldl", ".5", 0.5),
        ("ldl", "NaN", None),
        ("total_cost", "", None),
    ]
    rows = classify_texts(
        spark,
        [
            "header",
            None,
            "",
            *(make_csv_line(**{name: text}) for name, text, _ in cases),
        ],
    )
    assert [row[name] for row, (name, _, _) in zip(rows, cases, strict=True)] == [
        value for _, _, value in cases
    ]
    assert [row.status for row in rows] == ["superseded"] * (len(cases) - 1) + [
        "accepted"
    ]


def test_marks_invalid_lines_as_malformed(spark):
    # Intentionally corrupted test data.
    invalid_lines = [
        make_csv_line() + ",",
        make_csv_line()[:30],
        make_csv_line().replace(",", ";"),
        ",".join(PATIENT_TYPES),
        make_csv_line(patient_id="NA"),
        " ",
    ]
    invalid_lines += [
        make_csv_line(sex=text) for text in ('"open', '"a"b', 'a"b', ' "a"')
    ] + [make_csv_line() + ',"x']
    invalid_lines += [
        make_csv_line(age=text) for text in ("55.0", " 55", "2147483648", "٥٥", "55\n")
    ]
    invalid_lines += [
        make_csv_line(ldl=text)
        for text in ("1d", "Infinity", "1e999", "0x1p3", "nan", '"1,5"', ".", "1e")
    ]
    rows = classify_texts(spark, ["header", *invalid_lines])
    assert [(row.status, row.patient_id, row.dbp) for row in rows] == [
        ("malformed", None, None)
    ] * len(invalid_lines)


def reference_parse_line(text):
    """Parse a line with the standard library's CSV reader. All values are None if the line is malformed."""
    parsers = {
        "int": np.int32,
        "bigint": np.int64,
        "double": lambda field: float(Fraction(field)),
        "string": str,
    }
    try:
        (fields,) = csv.reader([text], strict=True)
        values = {
            name: (
                None
                if field in ("", "NA", "N/A", "NaN", "null")
                else parsers[data_type](field)
            )
            for field, (name, data_type) in zip(
                fields, PATIENT_TYPES.items(), strict=True
            )
        }
    except (csv.Error, ValueError, OverflowError):
        return dict.fromkeys(PATIENT_TYPES)
    return dict.fromkeys(PATIENT_TYPES) if values["patient_id"] is None else values


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'say "hi", \\ go',
        "two\nlines",
        "null",
        "#",
        "Fumée",
    ]
    df = create_local_table(
        spark,
        [(text, i, 0.1 * i) for i, text in enumerate(texts)],
        "text string, no int, x double",
    )
    OutputFolder(spark, str(tmp_path), "test").csv(
        "rows", derive_columns(df, x="IF(no = 0, double('nan'), x)")
    )
    expected = to_pandas(derive_columns(df, x="IF(no = 0, NULL, x)"))
    assert_same_rows(
        to_pandas(read_csv(spark, str(tmp_path / "rows"), df.schema)), expected
    )


def test_rerun_overwrites_table_only_on_success_and_keeps_backup(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path), "test")
    original_df = output.parquet("table", spark.range(3))
    with pytest.raises(PySparkException):
        output.parquet(
            "table",
            derive_columns(original_df, id="IF(id = 2, raise_error('stopped'), id)"),
        )
    assert output.parquet("table", original_df.where("id > 0")).count() == 2
    (backup_path,) = (tmp_path / BACKUP_DIR).iterdir()
    assert len(pd.read_parquet(backup_path)) == 3


def reference_flatten_pairs(test_id, detail):
    try:
        result = json.loads(detail or "", parse_constant=int)
    except ValueError:
        result = None
    is_json_object = isinstance(result, dict)
    result = result if is_json_object else {}
    for pair_no, pair in list(enumerate(result.get("pairwise") or [], 1)) or [
        (0, None)
    ]:
        yield (
            {"test_id": test_id, "pair_no": pair_no, "readable": is_json_object}
            | {name: result.get(name) for name in ("test", "statistic")}
            | dict(zip(("ci_low", "ci_high"), result.get("ci_95") or (None, None)))
            | {
                name: (pair or {}).get(name)
                for name in ("comparison", "rate_1", "rate_2")
            }
            | {"pair_p_value": (pair or {}).get("p_value")}
        )


def test_only_single_valid_json_object_is_readable(spark):
    # Synthetic test data; all but the first six are intentionally corrupted.
    details = [
        "{}",
        ' {"Test": "x", "statistic": 2} \n',
        '{"x": 1, "x": [{}], "test": "\\u00e9\\n"}',
    ]
    details += ['{"pairwise": [null, {}]}', '{"pairwise": [], "ci_95": null}']
    details += [
        None,
        "",
        "null",
        "[{}]",
        "3",
        '"a"',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{}],"x":[1',
        '{}],"values":[{}',
    ]
    details += ["{'test': 'a'}", '{"statistic": NaN}', '{"x": NaN}', '{"test": "a",}']
    details += ['{"x": "a\nb"}', '{"x": 01}', '{"x": [}']
    tests_df = create_local_table(
        spark, enumerate(details), "test_id bigint, detail string"
    )
    expected = [
        row for record in enumerate(details) for row in reference_flatten_pairs(*record)
    ]
    assert_same_rows(to_pandas(flatten_pairs(parse_details(tests_df))), expected)


def test_keyed_table_upsert_handles_late_data_duplicates_and_failed_writes(
    spark, tmp_path
):
    def make_df(*rows):
        return create_local_table(
            spark, rows, "key int, taken int, value string, flag boolean"
        ).coalesce(1)

    table = KeyedTable(
        spark,
        str(tmp_path),
        make_df().schema,
        ["key"],
        precedence=["taken"],
        sticky=["flag"],
    )
    assert not table.exists() and table.read().isEmpty()
    table.replace(make_df((1, None, "base", True), (2, None, "base", True)))
    updates_df = make_df((1, 5, "new", False), (3, 5, "new", False))
    for batch_df in (updates_df, make_df((1, 4, "late", False)), updates_df):
        table.upsert(batch_df)
    expected = [(1, 5, "new", True), (2, None, "base", True), (3, 5, "new", False)]
    with pytest.raises(PySparkException):
        table.upsert(
            derive_columns(
                make_df((2, 9, "lost", False)),
                value="IF(key = 2, raise_error('stopped'), value)",
            )
        )
    assert sorted(map(tuple, table.read().collect())) == expected
    table.compact()
    table.upsert(make_df((3, 1, "late", False)))
    assert sorted(map(tuple, table.read().collect())) == expected


def test_shared_folder_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    cluster_session.sparkContext.setCheckpointDir = pytest.fail
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
