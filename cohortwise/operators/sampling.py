"""Deterministic samples, train/test splits and cross-validation folds of exact sizes.

Rows are ordered by a seeded hash of their unique key, so results are independent of input partitioning
and task retries. Hashes are uniform, so splitting their range gives balanced buckets for any data
distribution. Rows are numbered within their bucket and offset by the row count of the preceding buckets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortwise.functions.expressions import number, over, quote, uniform
from cohortwise.operators.frames import derive_columns, project, summarize
from cohortwise.operators.joins import lookup_join
from cohortwise.protocol import KEY, LABEL, SEED
from cohortwise.session import parallelism

BUCKETS_PER_TASK = 16
MAX_BUCKETS = 131_072
_TEMP_COLUMNS = ("_draw", "_bucket", "_size", "_before", "_total", "_position")


def _with_buckets(
    rows: DataFrame, strata: Sequence[str], random_expr: str
) -> DataFrame:
    """Assign each row to a bucket and add the bucket's size, its row offset and the stratum total."""
    n_buckets = min(MAX_BUCKETS, BUCKETS_PER_TASK * parallelism(rows.sparkSession))
    bucketed_df = derive_columns(
        rows, _draw=random_expr, _bucket=f"floor(_draw * {n_buckets})"
    )
    bucket_counts = derive_columns(
        summarize(bucketed_df, [*strata, "_bucket"], _size="count(*)"),
        _before=f"sum(_size) {over(strata, '_bucket')} - _size",
        _total=f"sum(_size) {over(strata)}",
    )
    # Safe to broadcast: strata are limited to the two classes and the repeats, so this does not grow with the data.
    return bucketed_df.join(bucket_counts.hint("broadcast"), [*strata, "_bucket"])


def _with_stratum_position(
    bucketed_df: DataFrame, strata: Sequence[str], key: str
) -> DataFrame:
    """Add each row's 1-based position in its randomly ordered stratum."""
    bucket_row_number = (
        f"row_number() {over([*strata, '_bucket'], f'_draw, {quote(key)}')}"
    )
    return derive_columns(bucketed_df, _position=f"_before + {bucket_row_number}")


def sample_without_replacement(
    rows: DataFrame, size: int, key: str = KEY, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` distinct rows, or all rows if there are fewer, numbered by ``draw_no``."""
    candidates_df = _with_buckets(rows, [], uniform(seed, "sample", quote(key))).filter(
        f"_before < {size}"
    )
    return project(
        _with_stratum_position(candidates_df, [], key).filter(f"_position <= {size}"),
        *rows.columns,
        draw_no="_position",
    )


def sample_with_replacement(
    rows: DataFrame, size: int | None = None, key: str = KEY, seed: int = SEED
) -> DataFrame:
    """Draw ``size`` rows independently, numbered by ``draw_no``. ``size`` defaults to the input row count."""
    n_rows = rows.count()
    draws_df = project(
        rows.sparkSession.range(n_rows if size is None else size),
        draw_no="id + 1",
        _position=f"floor({uniform(seed, 'draw', 'id')} * {n_rows}) + 1",
    )
    population_df = _with_stratum_position(
        _with_buckets(rows, [], uniform(seed, "population", quote(key))), [], key
    )
    return project(draws_df.join(population_df, "_position"), *rows.columns, "draw_no")


def sample_each_group(
    rows: DataFrame, by: Sequence[str], size: int, key: str = KEY, seed: int = SEED
) -> DataFrame:
    """Sample up to ``size`` distinct rows per group, adding the group's full row count as ``group_size``.

    Groups with a null key are dropped. Rows are pre-filtered on their random value to reduce the shuffle.
    The filter leaves a margin of twelve standard deviations, so no group is undersampled.
    """
    rows = rows.dropna(subset=list(by))
    sized_df = lookup_join(rows, summarize(rows, by, group_size="count(*)"), by)
    randomized_df = derive_columns(
        sized_df, _draw=uniform(seed, "group sample", quote(key))
    )
    candidates_df = randomized_df.filter(
        f"_draw * group_size < {number(size + 12 * size**0.5 + 100)}"
    )
    ranked_df = derive_columns(
        candidates_df, _position=f"row_number() {over(by, f'_draw, {quote(key)}')}"
    )
    return ranked_df.filter(f"_position <= {size}").drop(*_TEMP_COLUMNS)


def stratified_split(
    rows: DataFrame,
    test_share: float = 0.2,
    label: str = LABEL,
    key: str = KEY,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name``: 'test' for ``test_share`` of each class, rounded to the nearest row, else 'train'.

    Unlabelled rows are dropped. For each class, only the bucket that spans the split boundary is shuffled.
    """
    labelled_df = rows.filter(f"{quote(label)} IN (0, 1)")
    bucketed_df = _with_buckets(
        labelled_df, [label], uniform(seed, "split", quote(key))
    )
    n_test = f"floor(_total * {number(test_share)} + 0.5D)"
    spans_boundary = f"_before < {n_test} AND {n_test} < _before + _size"
    ranked_df = derive_columns(
        bucketed_df.filter(f"NOT ({spans_boundary})"), _position="_before + 1"
    ).unionByName(
        _with_stratum_position(bucketed_df.filter(spans_boundary), [label], key)
    )
    return project(
        ranked_df,
        *rows.columns,
        split_name=f"IF(_position <= {n_test}, 'test', 'train')",
    )


def stratified_folds(
    rows: DataFrame,
    folds: int = 5,
    repeats: int = 1,
    label: str = LABEL,
    key: str = KEY,
    seed: int = SEED,
) -> DataFrame:
    """Assign each labelled row a ``fold_no`` for every ``repeat_no``; both are 1-based.

    Within a repeat and class, fold sizes differ by at most one row. ``place`` is the row's fractional position
    in the random order, so ``place < s`` selects a stratified fraction s that is a subset of any larger one.
    """
    strata = ["repeat_no", label]
    repeated_df = derive_columns(
        rows.filter(f"{quote(label)} IN (0, 1)"),
        repeat_no=f"explode(sequence(1, {repeats}))",
    )
    ranked_df = _with_stratum_position(
        _with_buckets(
            repeated_df, strata, uniform(seed, "folds", "repeat_no", quote(key))
        ),
        strata,
        key,
    )
    return project(
        ranked_df,
        *rows.columns,
        "repeat_no",
        fold_no=f"int((_position - 1) % {folds}) + 1",
        place="(_position - 0.5D) / _total",
    )
