"""Test the conversation prefix trie against an in-memory reference. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from cohortwise.llm.digests import id_list_digests
from cohortwise.llm.prefix_trie import prefix_trie
from cohortwise.llm.spilling_queue import MAX_SPILL_RUNS, SpillingQueue
from cohortwise.operators.frames import derive_columns
from tests.llm.support import EDGE_CASE_TEXTS, reference_trie, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NODE_STAT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def to_turn_rows(conversations):
    return [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def collect_node_stats(trie):
    conv_ids_by_end_node = defaultdict(list)
    for conv_id, node in sorted(trie.endings.collect()):
        conv_ids_by_end_node[node].append(conv_id)
    return sorted(
        (*(row[name] for name in NODE_STAT_COLUMNS), conv_ids_by_end_node[row.node])
        for row in trie.nodes.collect()
    )


@pytest.mark.parametrize("capacity", [1, 7, 10_000])
def test_spilling_queue_pops_all_items_for_each_key(capacity):
    rng = random.Random(0)
    queue = SpillingQueue(capacity)
    pushed_by_key = defaultdict(list)
    for key in range(400):
        assert sorted(queue.pop_all((key,))) == sorted(pushed_by_key[key])
        for _ in range(10):
            item = (key + rng.randint(1, 200), rng.randrange(5))
            queue.push(item)
            pushed_by_key[item[0]].append(item)
    assert (queue.n_spills > MAX_SPILL_RUNS) == (capacity < 10_000)


def test_trie_with_hot_prefix_matches_reference_when_queues_spill(spark, either_size):
    rng = random.Random(1)
    turn_pool = [
        (role, text or "") for role in ("user", "assistant") for text in EDGE_CASE_TEXTS
    ]
    hot_prefix = [("system", "be brief"), ("user", "hello there")]
    conversations = {
        conv_id: hot_prefix * (conv_id % 3 == 0)
        + rng.choices(turn_pool[: rng.choice([3, 7, 26])], k=rng.randint(0, 5))
        for conv_id in range(-20, 300)
    }
    conv_ids_df = table(
        spark, [(conv_id,) for conv_id in [None, *conversations] * 2], "conv_id bigint"
    )
    trie = prefix_trie(
        table(spark, to_turn_rows(conversations), TURNS_SCHEMA),
        conv_ids_df,
        queue_items=3,
    )
    assert collect_node_stats(trie) == reference_trie(conversations)


def test_handles_nulls_ties_duplicate_rows_and_extra_columns(spark):
    rows = [
        *[(1, 5, "user", "b"), (1, None, None, None)],
        *[(2, 0, "", ""), (2, 1, "user", "b"), (2, 1, "user", "b")],
        *[(3, 0, "us", "erb"), (None, 0, "user", "lost")],
    ]
    turns = derive_columns(
        table(spark, rows, TURNS_SCHEMA), depth="'mine'", node="0", digest="1"
    )
    expected = {
        1: [("", ""), ("user", "b")],
        2: [("", ""), ("user", "b"), ("user", "b")],
        3: [("us", "erb")],
    }
    assert collect_node_stats(prefix_trie(turns)) == reference_trie(expected)
    tied_rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    assert [
        row[3]
        for row in collect_node_stats(
            prefix_trie(table(spark, tied_rows, TURNS_SCHEMA))
        )
    ] == [2, 2, 2]


def test_handles_very_long_conversations_and_texts(spark):
    long_text = "word " * 200_000
    shared_prefix = [("user", long_text), *(("user", f"turn {i}") for i in range(4999))]
    conversations = {
        1: shared_prefix,
        2: [*shared_prefix, ("user", "more")],
        3: [("user", long_text + "!")],
        4: [("user", "hi")],
    }
    nodes = (
        prefix_trie(table(spark, to_turn_rows(conversations), TURNS_SCHEMA))
        .nodes.select(*NODE_STAT_COLUMNS)
        .collect()
    )
    assert len(nodes) == 5004 and min(nodes) == (
        1,
        0,
        None,
        4,
        3,
        3,
        200_000 + 2 * 4999,
    )


def test_empty_input_has_no_nodes_and_empty_conversations_have_only_root(spark):
    empty_df = table(spark, [], TURNS_SCHEMA)
    assert collect_node_stats(prefix_trie(empty_df)) == []
    assert collect_node_stats(
        prefix_trie(empty_df, table(spark, [(7,), (5,)], "conv_id int"))
    ) == reference_trie({5: [], 7: []})


def test_id_list_digests_use_numeric_order_across_ranges(spark):
    ids_by_key = {"many": list(range(-9000, 30_000, 7)), "one": [2**62], None: [10, 9]}
    df = table(
        spark,
        [
            (key, member_id)
            for key, ids in ids_by_key.items()
            for member_id in [*ids, None]
        ],
        "id string, key bigint",
    )
    expected = {
        key: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
        for key, ids in ids_by_key.items()
    }
    assert dict(id_list_digests(df, "id", "key", "digest").collect()) == expected
