import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, expr

from cohortwise.llm import ragged
from cohortwise.llm.hmm import Hmm
from cohortwise.llm.lm_scoring import (
    SUFFIX_CLASSES,
    HiddenMarkovLanguageModel,
    TokenizedCorpus,
)
from tests.llm.support import EDGE_CASE_TEXTS, table, words_of


def assert_base_scores(rows, texts, train_mask):
    tokenized = [[*words_of(text, lower=True), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_train in zip(tokenized, train_mask)
        if is_train
        for token in tokens
    )
    total = counts.total() + len(counts) + 1
    assert len(rows) == len(texts)
    for row, tokens in zip(rows, tokenized):
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 1) / total) for token in tokens)
        )
        assert -math.inf < row.score < 0


@pytest.mark.parametrize("stretch", [1, 2, 3, 5, 1024])
def test_forward_backward_matches_sum_over_all_paths(stretch):
    rng = np.random.default_rng(0)
    hmm = Hmm(rng.random(3), rng.random((3, 3)), rng.random((3, 4))).normalized()
    sequences = [[2], [0, 3, 3, 1, 2], [1, 1], [3, 0, 2, 2, 1]]
    expected = Hmm(*map(np.zeros_like, hmm))
    likelihoods = []
    for symbols in sequences:
        path_probs = {
            path: hmm.start[path[0]]
            * hmm.transition[path[:-1], path[1:]].prod()
            * hmm.emission[path, symbols].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, probability in path_probs.items():
            expected.start[path[0]] += probability / likelihoods[-1]
            np.add.at(
                expected.transition,
                (path[:-1], path[1:]),
                probability / likelihoods[-1],
            )
            np.add.at(expected.emission, (path, symbols), probability / likelihoods[-1])
    flattened = np.concatenate(sequences), ragged.bounds_from_lengths(
        [len(symbols) for symbols in sequences]
    )
    counts, total = hmm.expected_counts(*flattened, stretch)
    assert hmm.log10_likelihoods(*flattened, stretch) == pytest.approx(
        np.log10(likelihoods)
    )
    assert total == pytest.approx(np.log10(likelihoods).sum())
    assert all(np.allclose(*pair) for pair in zip(counts, expected))


def test_chunking_long_sequences_is_exact_with_near_absorbing_states():
    rng = np.random.default_rng(1)
    hmm = Hmm(rng.random(4), 1e12 * np.eye(4), rng.random((4, 3000)) * 1e6).normalized()
    bounds = ragged.bounds_from_lengths([9000, 1, 1024, 1025, 2048, 300])
    symbols = rng.integers(3000, size=bounds[-1])
    (counts, total), (unchunked_counts, unchunked_total) = (
        hmm.expected_counts(symbols, bounds, n) for n in (1024, 9000)
    )
    assert total == pytest.approx(unchunked_total, rel=1e-12)
    assert all(np.allclose(*pair, rtol=1e-9) for pair in zip(counts, unchunked_counts))
    assert [param_counts.sum() for param_counts in counts] == pytest.approx(
        [6, len(symbols) - 6, len(symbols)]
    )


def test_training_increases_likelihood_and_beats_unigram_baseline_on_held_out_text(
    documents,
):
    corpus = TokenizedCorpus.of(documents, learn=col("doc_id") % 7 != 0)
    model = HiddenMarkovLanguageModel.fit(corpus)
    rows = sorted(model.score(corpus).collect())
    docs = sorted(documents.collect())
    assert_base_scores(
        rows, [doc.text for doc in docs], [doc.doc_id % 7 for doc in docs]
    )
    assert all(before < after for before, after in pairwise(model.history))
    assert np.mean([row.score > row.base_score for row in rows[::7]]) > 0.95

    # Within each suffix class, the word probabilities and the unseen-word probability sum to 1.
    frequent_words = set(model.symbols.frequent.to_pylist())
    suffix_ids, counts = np.array(
        [
            (row.ending, row.n)
            for row in model.counts.collect()
            if bytes(row.word) not in frequent_words
        ]
    ).T
    seen_mass = np.bincount(
        suffix_ids, 10 ** model.symbols.log10_shares(suffix_ids, counts), SUFFIX_CLASSES
    )
    unseen_mass = 10 ** model.symbols.log10_shares(
        np.arange(SUFFIX_CLASSES), np.zeros(SUFFIX_CLASSES)
    )
    assert seen_mass + unseen_mass == pytest.approx(1)

    # Unlike the unigram baseline, the HMM scores single-language spans higher than interleaved languages.
    mixed_df = table(
        documents.sparkSession,
        [(0, "the of " * 10 + "der und " * 10), (1, "the der of und " * 10)],
    )
    contiguous, interleaved = sorted(
        model.score(TokenizedCorpus.of(mixed_df)).collect()
    )
    assert (
        contiguous.base_score == pytest.approx(interleaved.base_score)
        and contiguous.score > interleaved.score + 5
    )


def test_scores_match_reference_and_rank_gibberish_last(spark):
    # Synthetic test data: a frequent word, rare words sharing a suffix, and out-of-vocabulary words.
    train_texts = [
        "the " * 30 + "walking talking talking",
        "the singing ringing ringing",
    ]
    texts = [*train_texts, "talking", "walking", "xqzking", "xqz" * 1000 + "king"]
    corpus = TokenizedCorpus.of(table(spark, enumerate(texts)), expr("doc_id < 2"))
    model = HiddenMarkovLanguageModel.fit(corpus, states=2, passes=2)
    rare_counts, (start, transition, emission) = {
        "walking": 1,
        "talking": 2,
        "singing": 1,
        "ringing": 2,
    }, model.hmm
    symbols = {"": SUFFIX_CLASSES, "the": SUFFIX_CLASSES + 1}
    char_counts = Counter("".join(f"{word}$" for word in rare_counts))
    rows = sorted(model.score(corpus).collect())
    for row, text in zip(rows, texts, strict=True):
        forward, char_log_prob = start, 0
        for word in [*text.split(), ""]:
            word_prob = 1 if word in symbols else rare_counts.get(word, 0.5) / 6.5
            forward = (
                forward
                * word_prob
                * emission[
                    :,
                    symbols.get(
                        word, xxhash.xxh3_64_intdigest(b"gni") % SUFFIX_CLASSES
                    ),
                ]
            )
            forward = forward @ transition
            if word not in symbols | rare_counts:
                char_log_prob += sum(
                    math.log10((char_counts[char] + 1) / (char_counts.total() + 257))
                    for char in f"{word}$"
                )
        assert (row.score, row.spelled_score - char_log_prob) == pytest.approx(
            [math.log10(forward.sum())] * 2, rel=1e-4
        )
    assert (
        rows[2].score
        > rows[3].score
        > rows[4].score
        > rows[4].spelled_score
        > rows[5].spelled_score + 1000
    )


@pytest.mark.parametrize("learn", ["n % 3 != 0", "false"])
def test_scores_all_edge_case_rows(spark, learn):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a very long text " * 20_000]
    docs = table(spark, enumerate(texts), "n int, text string").selectExpr(
        "*", "bigint(NULL) AS doc_id", "1 AS score"
    )
    corpus = TokenizedCorpus.of(docs, expr(learn), keep=("n", "doc_id", "score"))
    rows = sorted(
        HiddenMarkovLanguageModel.fit(corpus, passes=2).score(corpus).collect()
    )
    assert_base_scores(
        rows, texts, [learn != "false" and n % 3 for n in range(len(texts))]
    )


def test_empty_input_returns_no_rows(spark):
    corpus = TokenizedCorpus.of(table(spark, []))
    assert HiddenMarkovLanguageModel.fit(corpus).score(corpus).collect() == []
