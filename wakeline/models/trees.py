"""Boosted trees represented as table rows, and SQL expressions to traverse them.

This representation lets thousands of trees be saved in one table and applied to all tracks in a single join.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

LEAF = -1
TREE_TYPE = "struct<feature: array<int>, value: array<double>, left: array<int>, right: array<int>>"

# Lower bound on the Hessian, which caps the Newton step for confidently misclassified tracks.
MIN_HESSIAN = 0.05


@dataclass(frozen=True)
class Tree:
    """A regression tree stored as parallel arrays indexed by node, with the root at index 0.

    A track goes ``left`` if its ``feature`` is at most ``value``, otherwise ``right``.
    At a ``LEAF``, ``value`` is the tree's contribution to the track's log-odds.
    """

    feature: np.ndarray
    value: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def from_fields(cls, fields: Sequence[Sequence]) -> "Tree":
        return cls(*map(np.array, fields))

    def fields(self) -> dict[str, list]:
        """Return the tree as a dict matching ``TREE_TYPE``."""
        return {name: field.tolist() for name, field in vars(self).items()}

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return each track's leaf index. ``features`` has one row per feature and one column per track."""
        leaves = np.zeros(features.shape[1], np.intp)
        stack = [(0, np.arange(features.shape[1]))]
        while stack:
            node, indices = stack.pop()
            if self.feature[node] == LEAF:
                leaves[indices] = node
            elif len(indices):
                is_left = features[self.feature[node]].take(indices) <= self.value[node]
                stack += (self.left[node], indices.compress(is_left)), (
                    self.right[node],
                    indices.compress(~is_left),
                )
        return leaves

    def unbinned(self, bin_edges: np.ndarray) -> "Tree":
        """Return a copy with each bin-index threshold replaced by that bin's upper edge."""
        is_internal = self.feature != LEAF
        value = self.value.copy()
        value[is_internal] = bin_edges[
            self.feature[is_internal], value[is_internal].astype(np.int64)
        ]
        return replace(self, value=value)


@dataclass(frozen=True)
class BoostedModel:
    """A one-vs-rest ensemble with one tree per class and boosting round. If ``normalised``, scores sum to 1."""

    rounds: Sequence[Sequence[Tree]]
    normalised: bool = False


def leaf_value(tree: str, features: str, max_depth: int) -> str:
    """Build SQL for the log-odds contribution of a tree of at most ``max_depth``, given a feature array."""
    leaf = f"aggregate(array_repeat(0, {max_depth}), 0, (node, level) -> {_next_node(tree, features, 'node')})"
    return f"{tree}.value[{leaf}]"


def with_leaf(df: DataFrame, tree: str, features: str, max_depth: int) -> DataFrame:
    """Add ``_leaf``, the index of the leaf that a feature array reaches in a tree of at most ``max_depth``.

    One projection per level keeps the traversal in generated code, which avoids copying the tree or the features.
    """
    df = df.withColumn("_leaf", lit(0))
    for _ in range(max_depth):
        df = df.withColumn("_leaf", expr(_next_node(tree, features, "_leaf")))
    return df


def decision_path_sql(tree: str, leaf: str, max_depth: int) -> str:
    """Build SQL for the node indices on the path from a leaf up to the root."""
    positions = ", ".join(
        f"array_position({tree}.{side}, element_at(path, -1))"
        for side in ("left", "right")
    )
    parent = f"int(greatest({positions}, 1) - 1)"
    return f"aggregate(array_repeat(0, {max_depth}), array({leaf}), (path, level) -> array_union(path, array({parent})))"


def _next_node(tree: str, features: str, node: str) -> str:
    return f"""CASE WHEN {tree}.feature[{node}] = {LEAF} THEN {node}
        WHEN {features}[{tree}.feature[{node}]] <= {tree}.value[{node}] THEN {tree}.left[{node}]
        ELSE {tree}.right[{node}] END"""
