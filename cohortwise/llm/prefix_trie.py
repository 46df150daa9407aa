"""Build a trie of conversation prefixes and count the tokens that deduplicating shared prefixes would save.

Subtree totals are computed by time-forward processing (Chiang et al. 1995). Spark sorts the nodes by descending
depth. A bottom-up pass then visits them in that order, sending each node's totals to its parent through a priority
queue that spills to disk. The number of jobs is therefore independent of depth, and no task holds a subtree in memory.

Given n conversations, a node is *heavy* if more than sqrt(n) share its prefix. The remaining *light* nodes form small
subtrees, which are distributed across partitions and aggregated in parallel. A final pass propagates their roots'
totals through the heavy nodes, of which there is at most one per sqrt(n) turns. This keeps a common prefix from
becoming a hot key.
"""

import math
from collections import namedtuple
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    length,
    lit,
    regexp_count,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema

from cohortwise.functions.expressions import over
from cohortwise.llm.columns import WORD_PATTERN, text_of
from cohortwise.llm.spilling_queue import SpillingQueue
from cohortwise.operators.frames import (
    derive_columns,
    project,
    create_local_table,
    summarize,
)
from cohortwise.operators.joins import lookup_join
from cohortwise.sources.storage import checkpoint

QUEUE_CAPACITY = 100_000
_BATCH_NODES = 10_000
_ROOT_HASH = bytes(16)
_ROOT_HASH_SQL = f"X'{_ROOT_HASH.hex()}'"
_TOTAL_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_COLUMNS = (
    "node",
    "parent",
    "depth",
    "conv_id",
    "parent_conv_id",
    "n_convs",
    "n_tokens",
    *_TOTAL_COLUMNS,
)
# is_top marks a node whose parent is outside the current pass. Initial totals cover only children outside the pass.
_Node = namedtuple("_Node", [*_COLUMNS, "is_top"])


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix.

    ``nodes`` holds each node's 128-bit hash (``node``), ``parent``, ``depth``, minimum member id (``conv_id``), the
    parent's minimum member id (``parent_conv_id``), member count (``n_convs``), last turn's word count (``n_tokens``)
    and ``n_children``. ``n_leaves`` counts the leaves and ``saved_tokens`` sums (n_convs - 1) * n_tokens over the
    node's subtree, including the node itself. The root has depth 0, no text and no parent. ``endings`` maps each
    ``conv_id`` to its terminal ``node``.
    """

    nodes: DataFrame
    endings: DataFrame


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    queue_items: int = QUEUE_CAPACITY,
) -> PrefixTrie:
    """Build a prefix trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Turns are equal if their role and full text match, treating null as empty. They are ordered by ``turn``, nulls
    first, with ties broken by content digest; duplicate rows count as separate turns. Rows with a null ``conv_id``
    are dropped. ``conversations`` may list additional ids, which have no turns and therefore end at the root. If
    there are no conversations, the trie has no nodes.

    Texts of any length are reduced to digests before the first shuffle. Each conversation's digests are streamed
    through a single task. A bottom-up pass keeps at most ``queue_items`` pending nodes in memory.
    """
    prefixes = checkpoint(_hash_prefixes(turns))
    endings = prefixes.where("is_last").select("conv_id", "node")
    if conversations is not None:
        conv_ids = project(conversations, conv_id="bigint(conv_id)").dropna().distinct()
        endings = endings.union(
            derive_columns(
                conv_ids.join(endings, "conv_id", "left_anti"), node=_ROOT_HASH_SQL
            )
        )
    endings = checkpoint(endings)
    n_convs, min_conv_id = endings.selectExpr(
        "count(*)", "coalesce(min(conv_id), 0)"
    ).first()

    heavy_nodes = checkpoint(
        _aggregate_nodes(prefixes).where(f"n_convs > {math.isqrt(n_convs)}")
    )
    light_nodes = checkpoint(
        _aggregate_bottom_up(
            _partition_subtrees(prefixes, heavy_nodes, min_conv_id), queue_items
        )
    )
    root = [(_ROOT_HASH, None, 0, 0, min_conv_id, n_convs)] if n_convs else []
    heavy_nodes = heavy_nodes.union(
        create_local_table(turns.sparkSession, root, heavy_nodes.schema)
    )
    return PrefixTrie(
        light_nodes.union(
            _aggregate_bottom_up(
                _top_nodes_with_totals(light_nodes, heavy_nodes), queue_items
            )
        ).select(*_COLUMNS),
        endings,
    )


def _hash_prefixes(turns: DataFrame) -> DataFrame:
    """Map each turn to its trie node, identified by a cumulative hash of the prefix's (depth, digest) pairs."""
    role, text = text_of("role"), text_of("text")
    digests = turns.select(
        col("conv_id").cast("bigint"),
        "turn",
        unhex(sha2(concat_ws(":", length(role), role, text), 256))
        .substr(1, 16)
        .alias("digest"),
        regexp_count(text, lit(WORD_PATTERN)).cast("bigint").alias("n_tokens"),
    )
    order_by = "turn NULLS FIRST, digest"
    turn_window = over(["conv_id"], order_by)
    running_window = over(["conv_id"], order_by, "ROWS UNBOUNDED PRECEDING")
    with_depth = derive_columns(
        digests.dropna(subset="conv_id"), depth=f"count(*) {running_window}"
    )
    hash_parts = (
        f"lpad(hex(bit_xor(xxhash64({seed}, depth, digest)) {running_window}), 16, '0')"
        for seed in (1, 2)
    )
    return project(
        derive_columns(with_depth, node=f"unhex({' || '.join(hash_parts)})"),
        "conv_id",
        "depth",
        "n_tokens",
        "node",
        parent=f"lag(node, 1, {_ROOT_HASH_SQL}) {turn_window}",
        is_last=f"lead(depth) {turn_window} IS NULL",
    )


def _aggregate_nodes(prefixes: DataFrame, *extra_keys: str) -> DataFrame:
    keys = [*extra_keys, "node", "parent", "depth", "n_tokens"]
    return summarize(prefixes, keys, conv_id="min(conv_id)", n_convs="count(*)")


def _partition_subtrees(
    prefixes: DataFrame, heavy_nodes: DataFrame, root_conv_id: int
) -> DataFrame:
    """Return the light nodes, repartitioned so that each subtree is in a single partition."""
    joined = lookup_join(
        prefixes,
        project(heavy_nodes, "node", crown_conv_id="conv_id"),
        ["node"],
        "left",
    )
    running_window = over(["conv_id"], "depth", "ROWS UNBOUNDED PRECEDING")
    with_subtree = derive_columns(
        joined,
        top=f"first(IF(crown_conv_id IS NULL, node, NULL), true) {running_window}",
        parent_conv_id=f"lag(crown_conv_id, 1, {root_conv_id}L) {over(['conv_id'], 'depth')}",
    )
    nodes = _aggregate_nodes(
        with_subtree.where("crown_conv_id IS NULL").repartition("top"),
        "top",
        "parent_conv_id",
    )
    return derive_columns(
        nodes, is_top="node = top", **dict.fromkeys(_TOTAL_COLUMNS, "0L")
    )


def _top_nodes_with_totals(light_nodes: DataFrame, heavy_nodes: DataFrame) -> DataFrame:
    """Return the heavy nodes in a single partition, each initialized with the totals of its light child subtrees."""
    subtree_roots = derive_columns(
        light_nodes.where("is_top"), node="parent", n_children="1L"
    )
    child_totals = summarize(
        subtree_roots, ["node"], **{name: f"sum({name})" for name in _TOTAL_COLUMNS}
    )
    nodes = heavy_nodes.join(child_totals, "node", "left").fillna(0, _TOTAL_COLUMNS)
    return derive_columns(
        nodes, parent_conv_id="bigint(NULL)", is_top="depth = 0"
    ).repartition(1)


def _aggregate_bottom_up(nodes: DataFrame, queue_items: int) -> DataFrame:
    """Compute subtree totals and ``parent_conv_id`` for nodes that are in the same partition as their parents."""
    sorted_nodes = nodes.select(*_Node._fields).sortWithinPartitions(
        desc("depth"), "node"
    )
    schema = sorted_nodes.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            _Node(*row) for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for output_rows in batched(
            _propagate_totals(rows, SpillingQueue(queue_items)), _BATCH_NODES
        ):
            yield pa.record_batch(list(zip(*output_rows)), arrow_schema)

    return sorted_nodes.mapInArrow(aggregate_partition, schema)


def _propagate_totals(nodes: Iterable[_Node], queue: SpillingQueue) -> Iterator[_Node]:
    """Roll up totals by queuing each node under its parent's sort key, then yielding it with ``parent_conv_id`` set."""
    for node in nodes:
        n_children = node.n_children
        n_leaves = node.n_leaves
        saved_tokens = node.saved_tokens + (node.n_convs - 1) * node.n_tokens
        for _, _, fields in queue.pop_all((-node.depth, node.node)):
            child = _Node(*fields)
            n_children += 1
            n_leaves += child.n_leaves
            saved_tokens += child.saved_tokens
            yield child._replace(parent_conv_id=node.conv_id)
        aggregated = node._replace(
            n_children=n_children, n_leaves=n_leaves or 1, saved_tokens=saved_tokens
        )
        if node.is_top:
            yield aggregated
        else:
            queue.push((1 - node.depth, node.parent, tuple(aggregated)))
