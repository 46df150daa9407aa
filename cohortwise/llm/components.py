"""Connected components: a distributed version using Spark joins and aggregations, and an in-memory union-find."""

import numpy as np
from pyspark.sql import DataFrame

from cohortwise.operators.frames import project, summarize
from cohortwise.operators.joins import broadcast_join, is_broadcastable, salted_join
from cohortwise.sources.storage import checkpoint, checkpoint_without_stats


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``component``, the smallest ID in its connected component.

    The smallest node of each component is omitted. The result is itself an edge list with the same components,
    so new edges can be added to it incrementally.

    Each iteration sets every node's parent to its smallest neighbour, shortcuts it to its grandparent and rewires
    the remaining edges to the parents of their endpoints (Liu and Tarjan, 2019). Path lengths halve in each
    iteration, the edge count never increases, and no step collects a node's adjacency list.
    """
    edges = checkpoint_without_stats(
        _canonicalize_edges(edges.toDF("one", "other").selectExpr("*", "true AS moved"))
    )
    # The edge count never increases, so the initial size sets the join strategy and partitioning for all iterations.
    is_small = is_broadcastable(edges)
    join = broadcast_join if is_small else salted_join

    def coalesce_if_small(df: DataFrame) -> DataFrame:
        return (
            df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
            if is_small
            else df
        )

    while not coalesce_if_small(edges).filter("moved").isEmpty():
        parents = checkpoint(
            coalesce_if_small(
                summarize(coalesce_if_small(edges), ["high"], parent="min(low)")
            )
        )
        joined = join(
            join(coalesce_if_small(edges), parents, ["high"]),
            parents.toDF("low", "above"),
            ["low"],
            "left",
        )
        endpoints = {
            "one": "if(low = parent, high, parent)",
            "other": "coalesce(above, low)",
        }
        edges = checkpoint_without_stats(
            coalesce_if_small(
                _canonicalize_edges(
                    project(
                        joined, **endpoints, moved="low != parent OR above IS NOT NULL"
                    )
                )
            )
        )
    return project(edges, node="high", component="low")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    oriented_edges = project(
        edges.filter("one != other"),
        "moved",
        high="greatest(one, other)",
        low="least(one, other)",
    )
    return summarize(oriented_edges, ["high", "low"], moved="bool_or(moved)")


class UnionFind:
    """In-memory disjoint-set forest over nodes 0 to n - 1, for use within a single task."""

    def __init__(self, n_nodes: int):
        self.parents = np.arange(n_nodes)

    def unite(self, src: np.ndarray, dst: np.ndarray) -> None:
        while len(src):
            src, dst = self.roots(src), self.roots(dst)
            src, dst = (
                np.maximum(src, dst)[src != dst],
                np.minimum(src, dst)[src != dst],
            )
            np.minimum.at(self.parents, src, dst)

    def roots(self, nodes: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Find the roots of the given nodes (all nodes by default), applying path compression."""
        ancestors = self.parents[nodes].copy()
        while ((next_ancestors := self.parents[ancestors]) != ancestors).any():
            self.parents[ancestors] = self.parents[next_ancestors]
            ancestors = self.parents[ancestors]
        self.parents[nodes] = ancestors
        return ancestors
