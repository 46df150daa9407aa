from collections import Counter

import pytest

from cohortwise.llm.parcels import HashPartitioner
from cohortwise.llm.substring_dedup import remove_repeated_passages, repeated_spans
from tests.llm.support import EDGE_CASE_TEXTS, make_random_words, table, words_of


def removed_positions(texts, window):
    word_lists = [words_of(text) for text in texts]
    ngram_lists = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in word_lists
    ]
    counts = Counter(ngram for ngrams in ngram_lists for ngram in ngrams)
    return [
        {
            position
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for position in range(start, start + window)
        }
        for ngrams in ngram_lists
    ]


def assert_matches_brute_force(rows, window):
    for row, removed in zip(
        rows, removed_positions([row.text for row in rows], window)
    ):
        words = words_of(row.text)
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert words_of(row.kept_text) == [
            word for position, word in enumerate(words) if position not in removed
        ]
        assert [span.start for span in row.removed_spans] == sorted(
            i for i in removed if i - 1 not in removed
        )
        assert removed or row.kept_text == row.text


def test_removes_exactly_the_repeated_windows_from_corpus(documents):
    rows = remove_repeated_passages(documents).collect()
    assert len(rows) == 1000 and 100 < sum(row.n_removed > 0 for row in rows) < 900
    assert_matches_brute_force(rows, 35)


def test_edge_case_rows_are_deduplicated_by_text_regardless_of_id(spark, either_size):
    passage = " ".join(make_random_words(6, 0))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *(
            (100 + n, " ".join(make_random_words(40, n, vocabulary=6)))
            for n in range(20)
        ),
        *((200 + n, f"start{n} {passage}\nend{n}") for n in range(300)),
        *[(600, "a repeated row is its own repeat")] * 2,
        (601, f"one id {passage}"),
        (601, "and two quite different texts here"),
        (None, f"{passage} without an id"),
        (None, "another row that has no id"),
        (-(2**63), "la " * 50),
        (2**63 - 1, passage.upper()),
    ]
    docs = table(spark, rows).selectExpr(
        "*", "'mine' AS key", "'mine' AS spans", "1 AS removed_spans", "1 AS n_words"
    )
    result = remove_repeated_passages(docs, window=4).collect()
    assert len(result) == len(rows) and {(row.key, row.spans) for row in result} == {
        ("mine", "mine")
    }
    assert_matches_brute_force(result, 4)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = table(spark, [(1, " Title\n\nx y  z\tlast  line\n"), (2, "x y z")])
    kept_texts = {
        row.doc_id: row.kept_text
        for row in remove_repeated_passages(docs, window=3).collect()
    }
    assert kept_texts == {1: " Title\n\nlast  line\n", 2: ""}


def test_finds_repeat_at_end_of_very_long_text(spark):
    words = make_random_words(600_000, 1)
    docs = table(
        spark,
        [(1, " ".join(words)), (2, " ".join(words[-35:])), (3, " ".join(words[:34]))],
    )
    rows = (
        remove_repeated_passages(docs)
        .select("doc_id", "n_words", "n_removed")
        .collect()
    )
    assert sorted(rows) == [(1, 600_000, 35), (2, 35, 35), (3, 34, 0)]


def test_banded_shuffle_matches_direct_shuffle(documents):
    texts = documents.selectExpr("doc_id AS key", "text")
    direct, banded = (
        sorted(repeated_spans(texts, 35, HashPartitioner(11, fan_out)).collect())
        for fan_out in (11, 3)
    )
    assert direct and direct == banded


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_null_or_empty_texts(spark, rows):
    result = remove_repeated_passages(table(spark, rows)).collect()
    assert len(result) == len(rows)
    assert_matches_brute_force(result, 35)
