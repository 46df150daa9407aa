"""End-to-end tests for the corpus pipeline stages and the table-level queries."""

import base64
import hashlib
import inspect
import zlib

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from cohortwise.llm import queries
from cohortwise.llm.tables import SCHEMAS
from cohortwise.sources.tables import table_path
from tests.llm.support import EDGE_CASE_TEXTS, table, words_of
from tests.llm.test_lm_scoring import assert_base_scores
from tests.llm.test_near_dedup import expected_groups
from tests.llm.test_substring_dedup import removed_positions

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def odd_folder(spark, documents, tmp_path_factory):
    """Write a documents table with edge-case and duplicate rows, and return its folder.

    The table also has a constant column with a dot in its name, and columns whose names conflict with output columns.
    """
    folder = str(tmp_path_factory.mktemp("corpus"))
    edge_case_df = table(
        spark,
        [(5000 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)],
        SCHEMAS["documents"],
    )
    docs = documents.union(edge_case_df).union(documents.where("doc_id < 20"))
    conflicting_cols = (
        f"'mine' AS {name}"
        for name in ("score", "n_words", "epoch", "document", "kept")
    )
    docs.selectExpr("'same' AS `meta.url`", "*", *conflicting_cols).coalesce(
        2
    ).write.parquet(table_path(folder, "documents"))
    return folder


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        table(spark, [], schema).write.parquet(table_path(folder, name))
    return folder


def test_each_stage_processes_previous_stage_output(
    spark, odd_folder, library, tmp_path
):
    corpus_pipeline.run(spark, odd_folder, str(tmp_path))
    raw = pd.read_parquet(table_path(odd_folder, "documents"))
    labeled, deduped, trimmed, mixed, encoded = (
        pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        list(stage) == list(raw) and set(stage.score) == {"mine"}
        for stage in (labeled, deduped, trimmed, mixed)
    )

    assert (
        labeled.text.map(lambda text: any(map(str.isalpha, text))).all()
        and labeled.lang.notna().all()
    )
    assert raw.query("n_chars > 200").doc_id.isin(labeled.doc_id).mean() > 0.99

    groups = expected_groups(set(zip(labeled.doc_id, labeled.text)), 5)
    assert sorted(deduped.doc_id) == [
        doc_id for doc_id, *_, is_kept in groups if is_kept
    ]

    remaining_words = {
        doc_id: [
            word
            for position, word in enumerate(words_of(text))
            if position not in removed
        ]
        for doc_id, text, removed in zip(
            deduped.doc_id, deduped.text, removed_positions(deduped.text, 35)
        )
    }
    assert dict(zip(trimmed.doc_id, trimmed.text.map(words_of))) == {
        doc_id: words for doc_id, words in remaining_words.items() if words
    }
    assert (trimmed.n_chars == trimmed.text.str.len())[trimmed.n_chars.notna()].all()

    n_words_before, n_words_after = (
        stage.text.map(words_of).map(len).sum() for stage in (trimmed, mixed)
    )
    assert n_words_after == pytest.approx(n_words_before, rel=0.03) and set(
        mixed.doc_id
    ) <= set(trimmed.doc_id)

    schedule = pd.read_parquet(tmp_path / corpus_pipeline.ORDER_TABLE)
    assert (
        sorted(schedule.doc_id) == sorted(mixed.doc_id)
        and not schedule.duplicated(["block", "slot"]).any()
    )

    texts = dict(zip(mixed.doc_id, mixed.text))
    assert sorted(encoded.doc_id) == sorted(mixed.doc_id)
    for row in encoded.itertuples():
        assert row.token_ids.tolist() == library.encode(
            texts[row.doc_id], add_bos=True, add_eos=True
        )
        assert row.round_trips == ("▁" not in texts[row.doc_id])


def test_kept_text_digest_normalizes_whitespace(spark, odd_folder):
    raw = pd.read_parquet(table_path(odd_folder, "documents"))
    expected = []
    for doc_id, text, removed in zip(
        raw.doc_id, raw.text, removed_positions(raw.text, 35)
    ):
        kept_text = " ".join(
            word
            for position, word in enumerate(words_of(text))
            if position not in removed
        )
        expected.append(
            (
                doc_id,
                len(words_of(text)),
                len(removed),
                hashlib.sha256(kept_text.encode()).hexdigest(),
            )
        )
    assert sorted(queries.repeated_passages(spark, odd_folder).collect()) == sorted(
        expected
    )


def test_unlabeled_corpus_drops_only_texts_without_letters(spark):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([None, "", "12 !", "word", "word " * 300_000])
    ]
    docs = table(spark, rows, SCHEMAS["documents"])
    assert sorted(
        corpus_pipeline.identify_languages(spark, docs, "").select("doc_id").collect()
    ) == [(3,), (4,)]


@pytest.fixture(scope="module")
def odd_documents(odd_folder):
    raw = pd.read_parquet(table_path(odd_folder, "documents"))
    return sorted(zip(raw.doc_id, (text or "" for text in raw.text)))


def test_holdout_split_is_determined_by_doc_id_checksum(
    spark, odd_folder, odd_documents
):
    checksums, texts = zip(
        *((zlib.crc32(str(doc_id).encode()), text) for doc_id, text in odd_documents)
    )
    languages = sorted(queries.document_languages(spark, odd_folder).collect())
    assert [row.held_out for row in languages] == [
        checksum % 4 == 2 for checksum in checksums
    ]
    scores = sorted(queries.document_likelihoods(spark, odd_folder).collect())
    assert [row.held_out for row in scores] == [
        checksum % 7 == 2 for checksum in checksums
    ]
    assert_base_scores(scores, texts, [not row.held_out for row in scores])
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }


def test_token_digests_and_counts_match_sentencepiece(
    spark, odd_folder, odd_documents, library
):
    digests, counts = [], []
    for doc_id, text in odd_documents:
        ids = library.encode(text, add_bos=True, add_eos=True)
        contents = np.array(ids, "<u4").tobytes(), library.decode(ids).encode()
        digests.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
        counts.append((doc_id, len(text.encode()), len(ids) - 2, len(ids) - 2 > 4096))
    assert sorted(queries.piece_round_trip(spark, odd_folder).collect()) == digests
    assert sorted(queries.document_token_counts(spark, odd_folder).collect()) == counts


def test_archiving_pages_to_same_folder_is_idempotent(spark, tmp_path):
    table(spark, [(1, "u", "é"), (2, None, "é")], SCHEMAS["pages"]).write.parquet(
        table_path(str(tmp_path), "pages")
    )
    digest = base64.b32encode(hashlib.sha1("é".encode()).digest()).decode()
    for _ in range(2):
        actual = sorted(
            queries.archived_pages(
                spark, str(tmp_path), f"{tmp_path}/archives"
            ).collect()
        )
        assert actual == [
            (1, 2, digest, "response", None),
            (2, 2, digest, "revisit", 1),
        ]


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_empty_results(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
