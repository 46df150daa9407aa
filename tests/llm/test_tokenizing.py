"""Test SentencePiece encoding, decoding and token counting against the sentencepiece library."""

import gc
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from cohortwise.llm import ragged
from cohortwise.llm.piece_codec import (
    BacktrackingEncoder,
    Decoder,
    decode_ids,
    encode_texts,
)
from cohortwise.llm.piece_model import DEFAULT_MODEL, PieceModel
from cohortwise.llm.token_counts import MergeTable, count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, make_adversarial_texts, table


def test_backtracking_encoder_matches_sentencepiece_bpe(piece_model, library):
    encoder = BacktrackingEncoder(piece_model)
    encoder.encoded.capacity, encoder.compatible.capacity = 100, 5000
    for text in make_adversarial_texts(list(piece_model.mergeable()), 3000):
        ids = np.frombuffer(encoder.encode(text.encode()), "<u4").tolist()
        assert ids == library.encode(text, add_bos=True, add_eos=True), text


def test_cached_encoder_works_after_class_is_unpickled_again(piece_model, library):
    # Each task deserializes a new copy of the class's methods, while the worker reuses its cached encoder.
    encoder_cls = cloudpickle.loads(cloudpickle.dumps(BacktrackingEncoder))
    encoder = encoder_cls(piece_model)
    cloudpickle.loads(cloudpickle.dumps(encoder_cls))
    gc.collect()
    assert np.frombuffer(encoder.encode(b"new words"), "<u4")[
        1:-1
    ].tolist() == library.encode("new words")


def test_invalid_utf8_encoding_matches_sentencepiece(piece_model, library):
    # Synthetic input with deliberately corrupted bytes.
    invalid_utf8 = b"caf\xc3 \xe2\x96 ok \xff\xfe"
    encoded = BacktrackingEncoder(piece_model).encode(invalid_utf8)
    assert np.frombuffer(encoded, "<u4").tolist() == library.encode(
        invalid_utf8, add_bos=True, add_eos=True
    )


def test_decoding_random_ids_matches_sentencepiece(piece_model, library):
    rng = random.Random(1)
    sequences = [
        [rng.randrange(rng.choice([3, 300, 32_000])) for _ in range(rng.randrange(8))]
        for _ in range(5000)
    ]
    sequences.append([3 + 0xC3, 2, 3 + 0xA9])
    ids, bounds = np.concatenate(sequences).astype(int), ragged.bounds_from_lengths(
        [len(ids) for ids in sequences]
    )
    assert Decoder(piece_model).decode(ids, bounds).to_pylist() == [
        library.decode(ids) for ids in sequences
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_documents_round_trip(spark, documents, piece_model, library, packed):
    edge_case_df = table(
        spark,
        [(None, text, "stale") for text in EDGE_CASE_TEXTS * 2],
        "doc_id bigint, text string, n_tokens string",
    )
    docs = (
        documents.limit(200)
        .selectExpr("doc_id", "text", "'stale' AS n_tokens")
        .union(edge_case_df)
    )
    encoded = encode_texts(
        docs, piece_model, packed=packed, decoded=True
    ).withColumnRenamed("decoded_text", "at_once")
    rows = decode_ids(encoded, piece_model).collect()
    assert len(rows) == 200 + 2 * len(EDGE_CASE_TEXTS) and all(
        row.at_once == row.decoded_text for row in rows
    )
    for row in rows:
        expected = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert (
            np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        ) == expected
        assert (row.n_tokens, row.decoded_text) == (
            len(expected),
            library.decode(expected),
        )


def test_decoding_handles_null_and_out_of_vocabulary_ids(spark, piece_model):
    df = table(
        spark,
        [(0, None), (1, []), (2, [None]), (3, [99_999, -5])],
        "n int, token_ids array<int>",
    )
    texts = [
        row.decoded_text for row in decode_ids(df, piece_model).orderBy("n").collect()
    ]
    assert texts == ["", "", " ⁇ ", " ⁇  ⁇ "]


def test_token_counts_match_sentencepiece(spark, documents, piece_model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *make_adversarial_texts(list(piece_model.mergeable()), 3000),
        "many words " * 500_000,
    ]
    docs = documents.select("doc_id", "text").union(
        table(spark, [(None, text) for text in texts])
    )
    rows = count_tokens(
        docs.selectExpr("*", "'stale' AS n_bytes"), piece_model
    ).collect()
    assert len(rows) == 1000 + len(texts)
    assert [row.n_tokens for row in rows] == [
        len(ids) for ids in library.encode([row.text or "" for row in rows])
    ]
    assert [row.n_bytes for row in rows] == [
        len((row.text or "").encode()) for row in rows
    ]


def test_long_character_run_is_counted_in_linear_time(piece_model, library):
    runs = [" " * 1_000_000, " " + "z" * 1_000_000]
    assert MergeTable.of(piece_model).count(pa.array(runs)).tolist() == [
        len(library.encode(run[1:])) for run in runs
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_null_or_empty_texts(spark, piece_model, rows):
    docs = table(spark, rows)
    assert [row.n_tokens for row in count_tokens(docs, piece_model).collect()] == [
        0
    ] * len(rows)
    decoded = decode_ids(encode_texts(docs, piece_model), piece_model).collect()
    assert [(row.token_ids, row.decoded_text) for row in decoded] == [
        ([1, 2], "")
    ] * len(rows)


def test_rejects_non_bpe_model(tmp_path):
    # A later trainer spec overrides the first, so append one that sets the model type to unigram.
    unigram_model = Path(
        os.environ["TOKENIZER_DIR"], DEFAULT_MODEL
    ).read_bytes() + bytes([0x12, 2, 0x18, 1])
    (tmp_path / "unigram.model").write_bytes(unigram_model)
    with pytest.raises(ValueError, match="merge type"):
        PieceModel.load(str(tmp_path / "unigram.model"))
