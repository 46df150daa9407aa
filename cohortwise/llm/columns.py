"""Column expressions shared by the operators."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from cohortwise.functions.expressions import quote

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots."""
    return col(quote(name))


def text_of(name: str) -> Column:
    return coalesce(column(name).cast("string"), lit(""))
