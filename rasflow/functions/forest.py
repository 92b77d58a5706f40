"""Tree-forest scoring as a Spark SQL expression.

A forest is stored as a node table ``(tree, node, feature, threshold, left,
right, p_alert)``: internal nodes carry a feature, a threshold and two
children (go left when the value is at most the threshold), leaves carry
``p_alert``.  The table is the model, so its size is fixed by training, not
by the data; it is collected once (with a size check) and compiled into one
nested ``CASE`` per tree.  Scoring is then a narrow projection that runs in
generated code on the executors, in batch and in streams alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasflow.schemas import FEATURES

# A forest larger than this is not a model to ship to every task.
MAX_FOREST_NODES = 200_000


@dataclass(frozen=True)
class TreeNode:
    node: int
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    p_alert: float | None


class Forest:
    """A forest of binary trees, ready to compile into column expressions."""

    def __init__(self, trees: dict[int, dict[int, TreeNode]]):
        if not trees:
            raise ValueError("a forest needs at least one tree")
        self.trees = trees

    @classmethod
    def from_table(cls, table: DataFrame) -> "Forest":
        rows = (table.select("tree", "node", "feature", "threshold", "left", "right", "p_alert")
                .limit(MAX_FOREST_NODES + 1).collect())
        if len(rows) > MAX_FOREST_NODES:
            raise ValueError(f"forest has more than {MAX_FOREST_NODES} nodes")
        trees: dict[int, dict[int, TreeNode]] = {}
        for r in rows:
            trees.setdefault(r["tree"], {})[r["node"]] = TreeNode(
                r["node"], r["feature"], r["threshold"], r["left"], r["right"], r["p_alert"])
        return cls(trees)

    @property
    def n_trees(self) -> int:
        return len(self.trees)

    def features_used(self) -> set[str]:
        return {n.feature for t in self.trees.values() for n in t.values() if n.feature is not None}

    def arrays(self) -> dict[str, np.ndarray]:
        """The forest as flat node arrays (all trees, global node numbers).

        ``roots`` holds each tree's root; ``feature`` indexes ``FEATURES``
        (-1 at leaves); leaves point to themselves.
        """
        unknown = self.features_used() - set(FEATURES)
        if unknown:
            raise ValueError(f"forest uses unknown features: {sorted(unknown)}")
        index = {f: i for i, f in enumerate(FEATURES)}
        base, roots = {}, []
        total = 0
        for t in sorted(self.trees):
            base[t] = total
            total += max(self.trees[t]) + 1
        feature = np.full(total, -1, dtype=np.int64)
        threshold = np.zeros(total)
        left = np.arange(total, dtype=np.int64)
        right = np.arange(total, dtype=np.int64)
        value = np.zeros(total)
        for t in sorted(self.trees):
            b = base[t]
            nodes = self.trees[t]
            if 0 not in nodes:
                raise ValueError(f"tree {t} has no root")
            roots.append(b)
            for n in nodes.values():
                g = b + n.node
                routes = (n.feature is not None and n.threshold is not None
                          and n.left in nodes and n.right in nodes)
                if routes:
                    feature[g] = index[n.feature]
                    threshold[g] = float(n.threshold)
                    left[g] = b + n.left
                    right[g] = b + n.right
                elif n.feature is None and n.p_alert is not None:
                    value[g] = float(n.p_alert)
                else:
                    # A node that can neither route nor answer: rows that
                    # reach it get no score.
                    value[g] = np.nan
        return {"roots": np.array(roots, dtype=np.int64), "feature": feature,
                "threshold": threshold, "left": left, "right": right, "value": value}

    def leaf_sum(self) -> Column:
        """Sum of the leaf values reached in every tree, over columns named
        after the features.

        Evaluated by an Arrow-batched pandas UDF that walks all trees for a
        whole batch at once with NumPy: one gather and compare per tree
        level, instead of one branch per node.  (Inlined as SQL, a forest of
        this size exceeds the JVM's method size for generated code.)
        """
        arrays = self.arrays()
        walk = _forest_walker(arrays)
        return walk(F.struct(*[F.col(f) for f in FEATURES]))


_ROWS_AT_ONCE = 512


def walk_forest(arrays: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Leaf-value sums for a matrix of feature rows (columns in ``FEATURES`` order).

    All trees advance one level per step: one gather and one comparison for
    some rows at once, few enough to stay in the processor's cache.  A missing
    (NaN) value compares false and goes right.
    """
    roots, threshold, value = arrays["roots"], arrays["threshold"], arrays["value"]
    # A leaf compares any feature, since both of its ways lead back to it.
    feature = np.maximum(arrays["feature"], 0)
    ways = np.stack([arrays["right"], arrays["left"]], axis=1).ravel()
    sums = np.empty(len(x))
    for at in range(0, len(x), _ROWS_AT_ONCE):
        some = np.ascontiguousarray(x[at:at + _ROWS_AT_ONCE])
        row = np.arange(len(some))[:, None] * some.shape[1]
        node = np.broadcast_to(roots, (len(some), roots.size))
        while True:
            left = some.ravel().take(row + feature.take(node)) <= threshold.take(node)
            following = ways.take(2 * node + left)
            if np.array_equal(following, node):
                break
            node = following
        sums[at:at + _ROWS_AT_ONCE] = value.take(node).sum(axis=1)
    return sums


def _forest_walker(arrays):
    @F.pandas_udf("double")
    def forest_leaf_sum(features: pd.DataFrame) -> pd.Series:
        x = features.to_numpy(dtype="float64", na_value=np.nan)
        return pd.Series(walk_forest(arrays, x))

    return forest_leaf_sum


def _double(x: float) -> str:
    """A SQL double literal that parses back to exactly ``x``."""
    v = float(x)
    if v != v or v in (float("inf"), float("-inf")):
        raise ValueError(f"non-finite value in forest: {x}")
    return f"{v!r}D"
