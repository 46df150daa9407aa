"""Test periodic run detection against a brute-force search over all periods. All texts are synthetic."""

import os
import random

import numpy as np
import pytest

from cohortwise.llm.periodic_runs import RunThresholds, collapse_periodic_runs
from cohortwise.llm.suffixes import lcp_array, suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_random_words,
    reference_collapse_runs,
    reference_periodic_runs,
    table,
    words_of,
)


def make_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    return [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_nested_repeats(rng, depth - 1) * rng.randint(1, 6)
    ]


def test_suffix_and_lcp_arrays_match_brute_force():
    rng = random.Random(0)
    for _ in range(100):
        symbols = [*map(ord, make_nested_repeats(rng, 2)), 0]
        expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
        suffix_order = suffix_array(np.array(symbols))
        expected_lcp = [
            len(os.path.commonprefix([symbols[a:], symbols[b:]]))
            for a, b in zip(expected, expected[1:])
        ]
        assert suffix_order.tolist() == expected and lcp_array(
            np.array(symbols), suffix_order
        ).tolist() == [0, *expected_lcp]


@pytest.mark.parametrize(
    "rule",
    [
        RunThresholds(),
        RunThresholds(min_words=1, min_repeats=2),
        RunThresholds(min_words=20, min_repeats=3),
    ],
)
def test_runs_and_collapsed_texts_match_brute_force(spark, rule):
    rng = random.Random(1)
    nested_texts = [" ".join(make_nested_repeats(rng, 3)[:400]) for _ in range(150)]
    binary_texts = [
        "\t\n".join(rng.choices("ab", k=rng.randint(1, 80))) for _ in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *nested_texts,
        *binary_texts,
        "a a a",
        "a a a",
        "é " * 6,
        "é " * 6,
        "A a " * 4,
    ]
    rows = collapse_periodic_runs(table(spark, list(enumerate(texts))), rule).collect()
    assert len(rows) == len(texts) and sum(len(row.runs) for row in rows) > 200
    for row in rows:
        words = words_of(row.text)
        runs = reference_periodic_runs(words, rule.min_words, rule.min_repeats)
        assert (row.n_words, row.runs, row.collapsed_text) == (
            len(words),
            runs,
            reference_collapse_runs(words, runs),
        )


def test_very_long_texts_are_searched_without_truncation(spark):
    pattern = make_random_words(50_000, seed=2)
    texts = [
        "a " * 150_000 + "b " + "a " * 150_000,
        " ".join(["first", *pattern * 4, "last"]),
        " ".join((pattern * 4)[:-1]),
    ]
    rows = (
        collapse_periodic_runs(table(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.runs for row in rows] == [
        [(0, 150_000, 1), (150_001, 150_000, 1)],
        [(1, 200_000, 50_000)],
        [],
    ]
    assert [row.collapsed_text for row in rows] == [
        "a b a",
        " ".join(["first", *pattern, "last"]),
        texts[2],
    ]


def test_overwrites_conflicting_columns_and_handles_empty_input(spark):
    docs = table(
        spark,
        [(None, "x " * 7, "mine", "kept")],
        "doc_id bigint, body string, runs string, `a.b` string",
    )
    (row,) = collapse_periodic_runs(docs, text_col="body").collect()
    assert (row.doc_id, row.runs, row["a.b"], row.collapsed_text) == (
        None,
        [(0, 7, 1)],
        "kept",
        "x",
    )
    assert collapse_periodic_runs(table(spark, [])).count() == 0
    assert collapse_periodic_runs(table(spark, [(1, None)])).first().runs == []


def test_thresholds_reject_min_repeats_below_two():
    with pytest.raises(ValueError, match="two repeats"):
        RunThresholds(min_repeats=1)
