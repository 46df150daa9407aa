import random
import string

import numpy as np
import pytest

from cohortwise.llm.gru import PADDING, BiGru
from cohortwise.llm.language_id import LanguageIdentifier
from tests.llm.support import EDGE_CASE_TEXTS, table

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def identifier(documents):
    return LanguageIdentifier.fit(documents.filter("doc_id % 4 != 0"))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BiGru.random(3, 4, rng, np.float64)
    windows = rng.integers(5, size=(7, 6))
    labels = rng.integers(4, size=6)
    windows[4:, 0] = PADDING

    def loss(weights):
        return -np.log(
            BiGru(*weights).label(windows)[:, labels, np.arange(6)][windows != PADDING]
        ).mean()

    for param_index, gradient in enumerate(network.gradient(windows, labels)):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        plus, minus = (
            [w + sign * delta if i == param_index else w for i, w in enumerate(network)]
            for sign in (1, -1)
        )
        assert (gradient * delta).sum() == pytest.approx(
            (loss(plus) - loss(minus)) / 2, rel=1e-5
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = BiGru.random(4, 3, np.random.default_rng(1), np.float64)
    unpadded = network.label(np.array([[1, 9, 1], [2, 2, 2], [3, 3, 9]]))
    assert not np.allclose(unpadded[1, :, 0], unpadded[1, :, 1]) and not np.allclose(
        unpadded[1, :, 0], unpadded[1, :, 2]
    )
    assert np.allclose(
        network.label(np.array([[1], [2], [3], [PADDING]]))[:3, :, 0], unpadded[:, :, 0]
    )


def test_high_accuracy_on_held_out_documents(identifier, documents):
    rows = identifier.transform(documents.filter("doc_id % 4 = 0")).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.97
    assert all(0 <= row.score <= 1 and 0 <= row.lang_share <= 1 for row in rows)


def test_learns_language_from_three_labelled_documents(documents):
    spanish_df = documents.filter("lang = 'es' AND n_chars > 500").orderBy("doc_id")
    identifier = LanguageIdentifier.fit(
        documents.filter("lang != 'es'").union(spanish_df.limit(3))
    )
    assert (
        np.mean(
            [
                row.lang_pred == "es"
                for row in identifier.transform(spanish_df).collect()
            ]
        )
        >= 0.9
    )


def test_classifies_forty_languages(spark):
    # Synthetic test data: each language is generated from its own set of syllables.
    rng, rows = random.Random(0), []
    for language in range(40):
        syllables = [
            "".join(rng.choices(string.ascii_lowercase, k=2)) for _ in range(25)
        ] + [" "] * 8
        rows += [
            (doc_id, "".join(rng.choices(syllables, k=300)), f"l{language}")
            for doc_id in range(40)
        ]
    docs = table(spark, rows, LABELLED_SCHEMA)
    predictions = (
        LanguageIdentifier.fit(docs.filter("doc_id < 30"))
        .transform(docs.filter("doc_id >= 30"))
        .collect()
    )
    assert (
        np.mean([row.lang_pred == row.lang and row.score >= 0.5 for row in predictions])
        >= 0.99
    )


def test_training_samples_from_all_parts_of_long_text(spark):
    # Synthetic test data: one text per language, switching to a new letter every 20,000 bytes.
    rows = [
        (1, "".join(letter * 20_000 for letter in letters), letters)
        for letters in ("abcde", "vwxyz")
    ]
    identifier = LanguageIdentifier.fit(table(spark, rows, LABELLED_SCHEMA), steps=30)
    predictions = identifier.transform(
        table(spark, [(1, letter * 64) for letter in "abcdevwxyz"])
    ).collect()
    assert all(row.text[0] in row.lang_pred and row.score > 0.9 for row in predictions)


def test_breaks_ties_alphabetically(spark):
    zero_network = BiGru(
        *map(np.zeros_like, BiGru.random(2, 2, np.random.default_rng(0)))
    )
    row = (
        LanguageIdentifier(("aa", "bb"), zero_network, 64)
        .transform(table(spark, [(1, "words")]))
        .first()
    )
    assert (row.lang_pred, row.score) == ("aa", 0.5)


def test_pools_predictions_over_entire_long_text(spark, identifier, documents):
    german, french = (
        " ".join(
            row.text
            for row in documents.filter(f"lang = '{lang}'").orderBy("doc_id").take(40)
        )
        for lang in ("de", "fr")
    )
    mixed_df = table(spark, [(1, german[:50_000] * 20 + french[:50_000] * 80)])
    (row,) = identifier.transform(mixed_df).drop("text").collect()
    assert row.lang_pred == "fr" and row.lang_share == pytest.approx(0.8, abs=0.08)


def test_texts_without_letters_are_undetermined(spark, identifier, tmp_path):
    identifier.save(spark, f"{tmp_path}/model.json")
    docs = table(spark, list(enumerate(EDGE_CASE_TEXTS * 2))).selectExpr(
        "*", "'stale' AS score"
    )
    rows = sorted(
        LanguageIdentifier.load(spark, f"{tmp_path}/model.json")
        .transform(docs)
        .collect()
    )
    assert rows == sorted(identifier.transform(docs).collect())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in identifier.languages
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )


def test_training_sample_is_bounded_and_independent_of_partitioning(documents):
    fit_params = {"sample_docs": 40, "steps": 3}
    model_a, model_b = (
        LanguageIdentifier.fit(documents.repartition(n), **fit_params) for n in (2, 5)
    )
    assert model_a.languages == ("de", "en", "es", "fr")
    assert all(
        np.array_equal(*weights) for weights in zip(model_a.network, model_b.network)
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, "words", None), (2, None, "en")], ["und", "und"]),
        ([(1, "a", "xx"), (2, "b", None)], ["xx"] * 2),
    ],
)
def test_training_with_zero_or_one_language(spark, rows, expected):
    docs = table(spark, rows, LABELLED_SCHEMA)
    assert [
        row.lang_pred for row in LanguageIdentifier.fit(docs).transform(docs).collect()
    ] == expected
