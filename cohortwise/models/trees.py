"""Decision tree ensemble with batch scoring and explanation of preprocessed feature vectors."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from cohortwise.models.examples import Vectors
from cohortwise.operators.frames import collect_bounded

MAX_NODES = 2_500_000
# For paths with more features than this, the lookup table only covers the condition bitmasks present in the data.
_FULL_LOOKUP_LIMIT = 6
_RANGES_AT_ONCE = 256

# A split is {"feature", "threshold", "cover", "left", "right"}; values at or below the threshold go left.
# A leaf is {"value", "cover"}. The cover is the number of training rows that reached the node.
# Splits in trees trained by this package also include "gain".
Node = dict


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive tree ensemble whose leaf values sum to the log-odds of a good outcome."""

    trees: list[Node]

    @classmethod
    def from_table(cls, table: DataFrame, names: Sequence[str]) -> Self:
        """Load an ensemble from a node table in which the root is node 1 and node k has children 2k and 2k + 1."""
        nodes = {
            (row.tree_no, row.node_no): row
            for row in collect_bounded(table, "tree nodes", MAX_NODES)
        }

        def build_node(tree_no: int, node_no: int) -> Node:
            row = nodes[tree_no, node_no]
            if row.is_leaf:
                return {"value": row.leaf_value, "cover": row.cover}
            children = {
                "left": build_node(tree_no, 2 * node_no),
                "right": build_node(tree_no, 2 * node_no + 1),
            }
            return {
                "feature": names.index(row.term),
                "threshold": row.threshold,
                "cover": row.cover,
                **children,
            }

        return cls(
            [
                build_node(tree_no, node_no)
                for tree_no, node_no in sorted(nodes)
                if node_no == 1
            ]
        )

    def node_rows(self, names: Sequence[str]) -> Iterator[tuple]:
        """Yield one row per node in the format read by ``from_table``, with the node's gain appended."""
        stack = [(tree_no, 1, tree) for tree_no, tree in enumerate(self.trees, 1)]
        while stack:
            tree_no, node_no, node = stack.pop()
            if "value" in node:
                fields = True, "", 0.0, node["value"]
            else:
                fields = False, names[node["feature"]], node["threshold"], 0.0
                stack += [
                    (tree_no, 2 * node_no, node["left"]),
                    (tree_no, 2 * node_no + 1, node["right"]),
                ]
            yield f"{tree_no}-{node_no}", tree_no, node_no, *fields, node[
                "cover"
            ], node.get("gain", 0.0)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.margins(Vectors.of(features))

    def margins(self, vectors: Vectors) -> np.ndarray:
        get_column = cache(vectors.column)
        total = np.zeros(len(vectors.dense))
        all_rows = np.arange(len(vectors.dense))
        stack = [(tree, all_rows) for tree in self.trees]
        while stack:
            node, rows = stack.pop()
            if "value" in node:
                total[rows] += node["value"]
            else:
                left_mask = get_column(node["feature"])[rows] <= node["threshold"]
                stack += [
                    (node["left"], rows.compress(left_mask)),
                    (node["right"], rows.compress(~left_mask)),
                ]
        return total

    def swept(self, features: np.ndarray, place: int, grid: np.ndarray) -> np.ndarray:
        """Return log-odds by grid value and row, with the feature at index ``place`` set to each grid value.

        A leaf contributes when the grid value satisfies its condition on that feature and the row satisfies all its
        other conditions. Each leaf is therefore evaluated once per row, regardless of grid size.
        """
        columns = np.ascontiguousarray(features.T)
        total = np.zeros((len(grid), len(features)))
        sums_by_range: dict[tuple[int, int], np.ndarray] = defaultdict(
            lambda: np.zeros(len(features))
        )
        sorted_grid = np.sort(grid)
        stack = [
            (tree, np.ones(len(features), bool), 0, len(grid)) for tree in self.trees
        ]
        while stack:
            node, row_mask, start, stop = stack.pop()
            if "value" in node:
                sums_by_range[start, stop] += node["value"] * row_mask
            elif node["feature"] == place:
                split_idx = int(
                    np.searchsorted(sorted_grid, node["threshold"], "right")
                )
                branches = (node["left"], start, min(split_idx, stop)), (
                    node["right"],
                    max(split_idx, start),
                    stop,
                )
                stack += [
                    (child, row_mask, low, high)
                    for child, low, high in branches
                    if low < high
                ]
            else:
                left_mask = row_mask & (columns[node["feature"]] <= node["threshold"])
                stack += [
                    (node["left"], left_mask, start, stop),
                    (node["right"], row_mask ^ left_mask, start, stop),
                ]
            if len(sums_by_range) == _RANGES_AT_ONCE or not stack:
                (starts, stops), ranks = (
                    np.array(list(sums_by_range)).T,
                    np.searchsorted(sorted_grid, grid)[:, None],
                )
                total += ((starts <= ranks) & (ranks < stops)).astype(float) @ np.array(
                    list(sums_by_range.values())
                )
                sums_by_range.clear()
        return total

    def base_value(self) -> float:
        """Return the expected log-odds, taking the cover-weighted average of the children at every split."""
        return float(
            sum(
                value * np.prod([fraction for *_, fraction in path.values()])
                for value, path in self._leaves()
            )
        )

    def shapley(
        self, features: np.ndarray, order: int = 1
    ) -> dict[tuple[int, ...], np.ndarray]:
        """Compute exact per-row Shapley values for each feature, or pairwise interaction indices if ``order`` is 2.

        The value of a feature subset is the log-odds when splits on those features follow the row and other splits
        are averaged by cover (Lundberg et al. 2020). Each leaf's contribution is a product over its path's features,
        so its Shapley values are integrals of a low-degree polynomial (Owen 1972). They depend only on which path
        conditions a row satisfies, so they are precomputed in a lookup table per leaf and indexed per row.
        """
        columns = np.ascontiguousarray(features.T)
        totals: dict[tuple[int, ...], np.ndarray] = defaultdict(
            lambda: np.zeros(len(features))
        )
        leaves = list(self._leaves())
        roots, weights = np.polynomial.legendre.leggauss(
            max((len(path) for _, path in leaves), default=0) // 2 + 1
        )
        for value, path in leaves:
            path_features = sorted(path)
            row_codes = np.zeros(len(features), dtype=np.intp)
            for bit, feature in enumerate(path_features):
                low, high, _ = path[feature]
                row_codes += (
                    (columns[feature] > low) & (columns[feature] <= high)
                ) << bit
            bitmasks = np.arange(1 << len(path_features))
            if len(path_features) > _FULL_LOOKUP_LIMIT:
                bitmasks, row_codes = np.unique(row_codes, return_inverse=True)
            cover_fractions = np.array([path[feature][2] for feature in path_features])
            deltas = (
                bitmasks[:, None] >> np.arange(len(path_features)) & 1
            ) - cover_fractions
            factors = cover_fractions[:, None] + deltas[:, :, None] * (roots + 1) / 2
            for bits in combinations(range(len(path_features)), order):
                other_bits = [
                    bit for bit in range(len(path_features)) if bit not in bits
                ]
                lookup = (
                    value
                    * deltas[:, bits].prod(axis=1)
                    * (factors[:, other_bits].prod(axis=1) @ weights / 2)
                )
                totals[tuple(path_features[bit] for bit in bits)] += lookup[row_codes]
        return dict(totals)

    def _leaves(self) -> Iterator[tuple[float, dict[int, tuple[float, float, float]]]]:
        """Yield each leaf's value and, for each feature on its path, the interval (low, high] and cover fraction."""
        stack = [(tree, {}) for tree in self.trees]
        while stack:
            node, path = stack.pop()
            if "value" in node:
                yield node["value"], path
                continue
            feature = node["feature"]
            threshold = node["threshold"]
            low, high, fraction = path.get(feature, (-np.inf, np.inf, 1.0))
            for side, bounds in (
                ("left", (low, min(high, threshold))),
                ("right", (max(low, threshold), high)),
            ):
                child = node[side]
                stack.append(
                    (
                        child,
                        path
                        | {
                            feature: (
                                *bounds,
                                fraction * child["cover"] / node["cover"],
                            )
                        },
                    )
                )
