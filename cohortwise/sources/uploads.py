"""Strict line-by-line parsing of uploaded cohort CSV files.

Spark's CSV reader tolerates malformed quoting and accepts numbers such as ``1d`` or ``Infinity``. Such input
should be rejected instead, so fields are split and validated with regular expressions.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.expressions import literal, literal_list, struct
from cohortwise.operators.frames import (
    broadcast_if_small,
    derive_columns,
    project,
    summarize,
)
from cohortwise.operators.ordering import with_row_number
from cohortwise.protocol import KEY
from cohortwise.sources.storage import checkpoint
from cohortwise.sources.tables import PATIENT_TYPES

NULL_VALUES = ("", "NA", "N/A", "NaN", "null")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_TEXT_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _cell_pattern(kind: str) -> str:
    if kind == "string":
        return f"(?:{_TEXT_PATTERN})"
    value_pattern = "|".join(
        [_DECIMAL_PATTERN if kind == "double" else _INTEGER_PATTERN, *NULL_VALUES]
    )
    return f'(?:"(?:{value_pattern})"|{value_pattern})'


_VALID_LINE_PATTERN = (
    r"\A" + ",".join(map(_cell_pattern, PATIENT_TYPES.values())) + r"\z"
)


def read_upload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all files under ``path``, with a ``line_id`` that increases in upload order."""
    lines = project(
        spark.read.text(path, recursiveFileLookup=True),
        uploaded_at="_metadata.file_modification_time",
        file_name="_metadata.file_path",
        block="_metadata.file_block_start",
        read_no="monotonically_increasing_id()",
        line_text="value",
    )
    lines = with_row_number(
        lines, [], ["uploaded_at", "file_name", "block", "read_no"], "line_id"
    )
    lines = lines.join(
        broadcast_if_small(summarize(lines, ["file_name"], first_id="min(line_id)")),
        "file_name",
    )
    return project(
        lines,
        "line_id",
        "file_name",
        line_no="line_id - first_id + 1",
        line_text="line_text",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the typed cohort columns to each data line. All of them are null if the line is malformed."""
    cells = {name: f"get(cells, {index})" for index, name in enumerate(PATIENT_TYPES)}
    all_in_range = " AND ".join(
        _fits(f"typed.{name}", cells[name], kind)
        for name, kind in PATIENT_TYPES.items()
    )
    parsed = derive_columns(
        lines.filter("line_no != 1 AND line_text != ''"),
        cells=f"IF(line_text RLIKE {literal(_VALID_LINE_PATTERN)}, {_cells('line_text')}, NULL)",
        typed=struct(
            **{
                name: f"try_cast({cells[name]} AS {kind})"
                for name, kind in PATIENT_TYPES.items()
            }
        ),
        patient=f"IF(typed.{KEY} IS NOT NULL AND {all_in_range}, typed, NULL)",
    )
    return parsed.selectExpr(*lines.columns, "patient.*")


def _cells(line: str) -> str:
    """Return SQL that splits a well-formed line into unquoted fields, mapping ``NULL_VALUES`` to null."""
    raw_cells = (
        f"regexp_extract_all({line} || ',', {literal(f'({_TEXT_PATTERN}),')}, 1)"
    )
    unquote_expr = """IF(startswith(cell, '"'), replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    cell_values = f"""IF(contains({line}, '"'), transform({raw_cells}, cell -> {unquote_expr}), split({line}, ','))"""
    return f"transform({cell_values}, cell -> IF(cell IN ({literal_list(NULL_VALUES)}), NULL, cell))"


def _fits(value: str, cell: str, kind: str) -> str:
    """Return a SQL predicate that checks that a well-formed field is in range for its type.

    On overflow, a double is cast to infinity and an integer to null.
    """
    return (
        f"NOT abs({value}) <=> double('inf')"
        if kind == "double"
        else f"({value} IS NOT NULL OR {cell} IS NULL)"
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and add a ``status``: 'malformed', 'accepted' (a patient's latest valid line) or 'superseded'."""
    parsed = checkpoint(parse_lines(lines))
    # Join on the unique line_id rather than the patient key to avoid skew from frequently resent patients.
    latest_lines = summarize(
        parsed.filter(f"{KEY} IS NOT NULL"), [KEY], line_id="max(line_id)"
    )
    classified = parsed.join(
        project(latest_lines, "line_id", is_last="true"), "line_id", "left"
    )
    status = f"CASE WHEN {KEY} IS NULL THEN 'malformed' WHEN is_last THEN 'accepted' ELSE 'superseded' END"
    return project(classified, *parsed.columns, status=status)
