import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from cohortwise.llm.mixing import MixtureConfig, mix_documents, mixing_schedule
from tests.llm.support import table

SCHEMA = "doc_id bigint, source string, text string"
DOCS_PER_SOURCE = {"web": 3000, "books": 500, None: 120, "code": 40}
ROWS = [
    (n, source, "word " * (5 + n % 11))
    for n, source in enumerate(
        source for source, size in DOCS_PER_SOURCE.items() for _ in range(size)
    )
]
TOKENS_PER_SOURCE = {
    source: sum(5 + n % 11 for n, doc_source, _ in ROWS if doc_source == source)
    for source in DOCS_PER_SOURCE
}


def weights_by_source(schedule):
    return {row.source: row.weight for row in schedule}


def reference_xxhash64(*values):
    """Compute Spark's ``xxhash64`` for NumPy integers and strings, skipping nulls."""
    state = 42
    for value in (value for value in values if value is not None):
        state = xxhash.xxh64_intdigest(
            value.encode() if isinstance(value, str) else value.tobytes(), state
        )
    return np.uint64(state).astype(np.int64)


def test_default_reweighting_matches_reference_for_nearly_balanced_sources(spark):
    rows = [
        (n, ("web", "books", None)[n % 10 % 3], "word " * (5 + n % 11))
        for n in range(600)
    ]
    doc_tokens = {n: len(text.split()) for n, _, text in rows}
    seed = np.int32(42)
    doc_keys = {
        n: reference_xxhash64(np.int64(n), np.int32(source is None), source, text)
        for n, source, text in rows
    }
    ids_per_source = [
        [n for n, doc_source, _ in rows if doc_source == source]
        for source in ("web", "books", None)
    ]
    tokens = np.array([sum(map(doc_tokens.get, doc_ids)) for doc_ids in ids_per_source])

    def entropy(exponent):
        return -sum(
            weight * np.log(weight)
            for weight in tokens**exponent / sum(tokens**exponent)
        )

    exponent, blocks = 0.0, defaultdict(list)
    for step in 0.5 ** np.arange(1, 25):
        exponent += step * (
            entropy(exponent + step) >= 0.3 * entropy(1) + 0.7 * np.log(3)
        )
    for doc_ids, quota in zip(
        ids_per_source, sum(tokens) * tokens**exponent / sum(tokens**exponent)
    ):
        cumulative_tokens = 0
        for epoch in np.arange(2, dtype=np.int32):
            shuffle_keys = {
                n: reference_xxhash64(doc_keys[n], epoch, seed) for n in doc_ids
            }
            for n in sorted(
                doc_ids,
                key=lambda n: (
                    shuffle_keys[n] % math.ceil(len(doc_ids) / 64),
                    shuffle_keys[n],
                ),
            ):
                if (progress := (cumulative_tokens + doc_tokens[n] / 2) / quota) < 1:
                    block = np.int64(progress * math.ceil(sum(tokens) / 1000))
                    blocks[block].append(
                        (
                            reference_xxhash64(doc_keys[n], epoch, block, seed),
                            n,
                            epoch,
                            block,
                        )
                    )
                cumulative_tokens += doc_tokens[n]
    expected = [
        (*sample[1:], slot)
        for samples in blocks.values()
        for slot, sample in enumerate(sorted(samples))
    ]
    schedule = mixing_schedule(
        table(spark, rows, SCHEMA), MixtureConfig(block_tokens=1000)
    )
    assert sorted(
        schedule.select("doc_id", "epoch", "block", "slot").collect()
    ) == sorted(expected)
    assert 0.5 < exponent < 0.6 and any(epoch for _, epoch, *_ in expected)


def test_weights_meet_target_entropy_and_sampled_tokens_match_weights(
    spark, either_size
):
    mixture = MixtureConfig(target_entropy=0.8, max_epochs=20, block_tokens=4000)
    schedule = mixing_schedule(table(spark, ROWS, SCHEMA), mixture).collect()
    weights = weights_by_source(schedule)
    exponent = schedule[0].exponent
    budget = sum(TOKENS_PER_SOURCE.values())
    assert -sum(w * np.log(w) for w in weights.values()) == pytest.approx(
        0.8 * np.log(4), abs=1e-6
    )
    n_blocks = -(-budget // 4000)
    for source, tokens in TOKENS_PER_SOURCE.items():
        assert weights[source] == pytest.approx(
            tokens**exponent / sum(t**exponent for t in TOKENS_PER_SOURCE.values())
        )
        source_rows = [row for row in schedule if row.source == source]
        assert sum(row.n_tokens for row in source_rows) == pytest.approx(
            weights[source] * budget, abs=7.5
        )
        sample_counts, epochs = (
            Counter(row.doc_id for row in source_rows),
            weights[source] * budget / tokens,
        )
        assert {
            sample_counts[n] for n, doc_source, _ in ROWS if doc_source == source
        } == {int(epochs), int(epochs) + 1}
        tokens_per_block = np.bincount(
            [row.block for row in source_rows],
            [row.n_tokens for row in source_rows],
            n_blocks,
        )
        assert tokens_per_block == pytest.approx(
            weights[source] * budget / n_blocks, abs=15
        )
    for block in range(n_blocks):
        slots = sorted(row.slot for row in schedule if row.block == block)
        assert slots == list(range(len(slots)))


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    mixture = MixtureConfig(target_entropy=1, max_epochs=3, budget_tokens=20_000)
    schedule = mixing_schedule(table(spark, ROWS, SCHEMA), mixture).collect()
    assert weights_by_source(schedule)["code"] * 20_000 / TOKENS_PER_SOURCE[
        "code"
    ] == pytest.approx(3, abs=1e-5)
    assert max(row.epoch for row in schedule) == 2


@pytest.mark.parametrize(
    "mixture", [MixtureConfig(target_entropy=0), MixtureConfig(max_epochs=1)]
)
def test_proportional_weights_sample_each_document_once(spark, mixture):
    schedule = mixing_schedule(table(spark, ROWS, SCHEMA), mixture).collect()
    assert (
        sorted(row.doc_id for row in schedule) == list(range(len(ROWS)))
        and schedule[0].exponent == 1
    )


def test_order_depends_on_seed_not_partitioning_and_plan_has_no_python_udfs(
    spark, capsys
):
    single_partition_df, multi_partition_df = (
        mixing_schedule(table(spark, ROWS, SCHEMA, partitions)) for partitions in (1, 7)
    )
    reseeded_df = mixing_schedule(table(spark, ROWS, SCHEMA), MixtureConfig(seed=1))
    assert (
        set(single_partition_df.collect())
        == set(multi_partition_df.collect())
        != set(reseeded_df.collect())
    )
    single_partition_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_handles_duplicates_and_nulls_and_preserves_extra_columns(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "p q r s"),
        (2, "a", None),
        (3, "blank", " "),
    ]
    docs = table(spark, rows, SCHEMA).selectExpr(
        "*", "'mine' AS doc_key", "'mine' AS draws", "'stale' AS epoch"
    )
    mixed = mix_documents(docs, MixtureConfig(budget_tokens=16)).collect()
    assert Counter((row.doc_id, row.epoch) for row in mixed) == {
        (1, 0): 2,
        (1, 1): 2,
        (None, 0): 1,
        (None, 1): 1,
    }
    assert {(row.doc_key, row.draws) for row in mixed} == {("mine", "mine")}


def test_precomputed_token_counts_with_document_longer_than_block(spark):
    docs = table(spark, [(1, "a", "long"), (2, "a", "short")], SCHEMA).selectExpr(
        "*", "if(doc_id = 1, 1e10, 5) AS n"
    )
    schedule = mixing_schedule(docs, tokens_col="n").select("doc_id", "n_tokens")
    assert sorted(schedule.collect()) == [(1, 10**10), (2, 5)]


def test_empty_input_returns_no_rows_and_infeasible_budget_raises(spark):
    assert mix_documents(table(spark, [], SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="cannot fill"):
        mixing_schedule(table(spark, ROWS, SCHEMA), MixtureConfig(budget_tokens=10**9))
