"""Parse the nested JSON test results reported by external studies."""

from pyspark.sql import DataFrame

from cohortwise.functions.expressions import literal, struct
from cohortwise.operators.frames import derive_columns, project

DETAIL_TYPE = (
    "struct<test: string, statistic: double, ci_95: array<double>, "
    "pairwise: array<struct<comparison: string, rate_1: double, rate_2: double, p_value: double>>, "
    "interpretation: string>"
)
RESULT_SCHEMA = f"test_id bigint, study_id bigint, hypothesis string, p_value double, result {DETAIL_TYPE}"
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"


def parse_details(tests: DataFrame) -> DataFrame:
    """Replace the ``detail`` string with a ``result`` struct, which is null unless it is one valid JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the string is parsed in
    an array between two sentinels derived from its hash. Both keep their positions only if it is exactly one value.
    """
    sentinel = "string(xxhash64(detail))"
    sentinel_json = f"to_json({struct(test=sentinel)})"
    envelope = f"""'{{"values":[' || {sentinel_json} || ',' || detail || ',' || {sentinel_json} || ']}}'"""
    schema = literal(f"values array<{DETAIL_TYPE}>, broken string")
    parsed = derive_columns(
        tests, parsed=f"from_json({envelope}, {schema}, {_STRICT_JSON_OPTIONS})"
    )
    sentinels_match = " AND ".join(
        f"get(parsed.values, {index}).test = {sentinel}" for index in (0, 2)
    )
    is_valid = (
        f"parsed.broken IS NULL AND size(parsed.values) = 3 AND {sentinels_match}"
    )
    return derive_columns(
        parsed, result=f"IF({is_valid}, parsed.values[1], NULL)"
    ).drop("detail", "parsed")


def flatten_pairs(results: DataFrame) -> DataFrame:
    """Explode to one row per pairwise comparison, numbered from 1. A test with none gets one row numbered 0."""
    pairs = results.selectExpr(
        "test_id", "result", "posexplode_outer(result.pairwise) AS (place, pair)"
    )
    return project(
        pairs,
        "test_id",
        pair_no="coalesce(place + 1, 0)",
        readable="result IS NOT NULL",
        test="result.test",
        statistic="result.statistic",
        ci_low="get(result.ci_95, 0)",
        ci_high="get(result.ci_95, 1)",
        comparison="pair.comparison",
        rate_1="pair.rate_1",
        rate_2="pair.rate_2",
        pair_p_value="pair.p_value",
    )
