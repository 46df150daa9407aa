from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cohortwise.llm.fingerprints import fingerprint_texts, likeness, weighted_minhash
from cohortwise.llm.words import TokenizedTexts
from tests.llm.support import EDGE_CASE_TEXTS, make_random_words, table, words_of


def generalised_jaccard(left, right):
    left, right = (Counter(words_of(text, lower=True)) for text in (left, right))
    return (left & right).total() / (left | right).total()


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("a", "a a a"),
        ("a " * 100 + "b", "a " * 70 + "b " * 31),
        ("a b c d", "C D e f"),
        ("a b", "c d"),
        (
            " ".join(make_random_words(900, 1, vocabulary=200)),
            " ".join(make_random_words(500, 2, vocabulary=300)),
        ),
    ],
    ids=["weights only", "heavy weights", "sets", "disjoint", "documents"],
)
def test_minhash_collision_rate_matches_generalised_jaccard(one, other):
    signatures = weighted_minhash(
        TokenizedTexts.of(pa.array([one, other]), lower=True), samples=8000, seed=3
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        generalised_jaccard(one, other), abs=0.02
    )


def test_similarity_estimate_is_unbiased_with_variance_of_independent_samples(
    documents,
):
    docs = documents.filter("n_chars > 500").selectExpr(
        "text", "left(text, int(n_chars * 0.6)) AS start"
    )
    docs = fingerprint_texts(docs, {"text": "fingerprint", "start": "other"})
    rows = docs.withColumn(
        "likeness", likeness(col("fingerprint"), col("other"))
    ).collect()
    errors = np.array(
        [row.likeness - generalised_jaccard(row.text, row.start) for row in rows]
    )
    assert abs(errors.mean()) < 0.02 and errors.std() < 1.15 * np.sqrt(0.25 / 64)


def test_fingerprint_depends_only_on_text(spark):
    long_text = " ".join(make_random_words(500_000, 1, vocabulary=50_000))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} {' '.join(make_random_words(200_000, 2))}",
    ]
    docs = table(spark, list(enumerate(texts)) * 2).selectExpr("*", "0 AS fingerprint")
    actual = set(
        fingerprint_texts(docs)
        .union(fingerprint_texts(docs.coalesce(1)))
        .drop("text")
        .collect()
    )
    assert len(actual) == len(texts)
    blank_ids = {doc_id for doc_id, text in enumerate(texts) if not words_of(text)}
    assert {
        doc_id for doc_id, fingerprint in actual if fingerprint == "0" * 512
    } == blank_ids
    assert (
        len({fingerprint for _, fingerprint in actual})
        == len(texts) - len(blank_ids) + 1
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (None, "")]])
def test_handles_empty_input_and_blank_text(spark, rows):
    assert [
        row.fingerprint for row in fingerprint_texts(table(spark, rows)).collect()
    ] == ["0" * 512] * len(rows)
