import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cohortwise.llm import near_dedup
from cohortwise.llm.components import connected_components
from cohortwise.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from cohortwise.llm.sketching import ShingleSets, choose_lsh_bands, minhash_sketch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_random_words,
    reference_connected_components,
    table,
    words_of,
)


def expected_groups(rows, width):
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = words_of(text, lower=True)
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    roots = reference_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def apply_random_edits(words, n_edits, seed):
    words = list(words)
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_corpus_groups_match_exact_similarity_join(documents):
    groups = sorted(
        near_duplicate_groups(documents, SimilarityConfig(shingle_words=4)).collect()
    )
    assert groups == expected_groups(documents.select("doc_id", "text").collect(), 4)
    assert 50 < sum(not row.kept for row in groups) < 400


def test_skewed_buckets_do_not_miss_duplicates(spark, either_size, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 10_000)
    base, chain, boilerplate, borderline = (
        make_random_words(n, seed) for seed, n in enumerate((150, 400, 60, 14))
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["exactly the same few words here"] * 150,
        *(apply_random_edits(base, 1 + seed % 4, seed) for seed in range(160)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 10)),
        *(
            " ".join(boilerplate + make_random_words(4 + seed % 30, 100 + seed // 2))
            for seed in range(120)
        ),
        *(" ".join(words) for words in (borderline, borderline[:12], borderline[3:])),
        "SHORT Text",
        "short\ntext",
    ]
    rows = list(zip(random.Random(0).sample(range(-5000, 5000), len(texts)), texts))
    assert sorted(
        near_duplicate_groups(table(spark, rows)).collect()
    ) == expected_groups(rows, 5)


def test_finds_duplicate_pairs_that_do_not_match_the_pivot(spark):
    # Each pair shares part of its suffix. The base text alone has the smallest shingle set in most buckets,
    # but is not a near-duplicate of any document.
    base = make_random_words(100, 0)
    suffixes = [
        make_random_words(14, 1 + n // 2) + make_random_words(13, 1000 + n)
        for n in range(300)
    ]
    rows = list(enumerate(" ".join(base + suffix) for suffix in [*suffixes, []]))
    expected = expected_groups(rows, 5)
    assert sum(not is_kept for *_, is_kept in expected) == 150
    assert (
        sorted(near_duplicate_groups(table(spark, rows, partitions=8)).collect())
        == expected
    )


def test_handles_duplicate_ids_null_ids_and_long_texts(spark):
    long_doc_words = make_random_words(200_000, 5)
    texts = {
        "long": " ".join(long_doc_words),
        "near": apply_random_edits(long_doc_words, 100, 1),
        "half": " ".join(long_doc_words[:100_000]),
    }
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (2, "c d"),
        (3, "c d"),
        (None, "a b"),
        (None, "a b"),
        (4, None),
    ]
    rows += [(5, texts["long"]), (6, texts["near"]), (7, texts["half"])]
    docs = table(spark, rows).selectExpr(
        "*", "'mine' AS kept", "'mine' AS component_id"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(
        row.doc_id or 0
        for row in deduped_df.filter("kept = 'mine'").drop("text").collect()
    ) == [0, 0, 1, 4, 5, 7]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_minhash_sketches_are_dense_and_estimate_jaccard_similarity(size):
    word_lists = [make_random_words(4 * size // 3, seed) for seed in range(200)]
    texts = [
        " ".join(part) for words in word_lists for part in (words[:size], words[-size:])
    ]
    sketches = minhash_sketch(ShingleSets.of(pa.array(texts), 1), 160)
    jaccard_estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert sketches.max() < 2**63
    assert jaccard_estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert jaccard_estimates.std() < 1.15 * np.sqrt(0.25 / 160)


@pytest.mark.parametrize("similarity", [0.1, 0.5, 0.8, 0.95, 1.0])
def test_lsh_bands_meet_target_false_negative_rate(similarity):
    n_bands, bins_per_band = choose_lsh_bands(similarity, 1e-5)
    assert (1 - similarity**bins_per_band) ** n_bands <= 1e-5


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    chain = random.Random(3).sample(range(1500), 1500)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2300)),
        (7000, 7000),
        (-1, -2),
        (-2, -1),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        table(spark, [*edges, (None, 3)], "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
