"""Gradient-boosted trees for binary classification, trained and scored using only SQL functions.

Each tree level takes one aggregation, which builds gradient histograms of the logistic loss by
node, feature and bin. Only these histograms are collected to the driver, and the bin count bounds
their size. The fitted model is a sum of CASE expressions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, log1p, struct, when

from stopclock.session import checkpoint

# Features are non-negative and binned on a log scale, so even 2**31 falls below bin 1,400.
_BINS_PER_LOG_UNIT = 64
_ROWS_PER_TASK = 100_000
_L2 = 1.0
_MIN_GAIN = 1.0


@dataclass
class Tree:
    """A decision tree with heap-indexed nodes. Bins at or below a split's threshold go left."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def sql(self, outputs: dict[int, float], node: int = 1) -> str:
        """Build the SQL expression that maps a row to the output of its leaf."""
        if node not in self.splits:
            return f"{outputs[node]:e}"
        feature, threshold = self.splits[node]
        left = self.sql(outputs, 2 * node)
        right = self.sql(outputs, 2 * node + 1)
        return f"CASE WHEN bins.{feature} <= {threshold} THEN {left} ELSE {right} END"


@dataclass
class BoostedTrees:
    """An ensemble of trees whose outputs are added to the prior log-odds."""

    prior: float
    trees: list[Tree]

    def probability(self) -> Column:
        """Return the positive-class probability. Requires the ``bins`` column."""
        terms = [f"{self.prior:e}", *(tree.sql(tree.values) for tree in self.trees)]
        return expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def bin_features(features: dict[str, Column]) -> Column:
    """Build the ``bins`` struct column with the bin index of each feature."""
    bins = (
        floor(log1p(x) * _BINS_PER_LOG_UNIT).alias(name) for name, x in features.items()
    )
    return struct(*bins).alias("bins")


def fit_trees(
    examples: DataFrame, max_trees: int = 16, depth: int = 3, learning_rate: float = 0.5
) -> BoostedTrees:
    """Fit boosted trees on all rows, using the ``bins`` and boolean ``label`` columns.

    Training stops early when no split reaches the minimum gain. With empty input, the model
    favors the negative class.
    """
    counts = checkpoint(examples.groupBy("bins", "label").agg(count("*").alias("rows")))
    totals = [
        F.sum(when(col("label") == label, col("rows"))) for label in (True, False)
    ]
    num_distinct, num_positive, num_negative = counts.agg(count("*"), *totals).first()
    counts = counts.coalesce(1 + num_distinct // _ROWS_PER_TASK)
    features = counts.schema["bins"].dataType.names
    model = BoostedTrees(
        math.log(((num_positive or 0) + 0.5) / ((num_negative or 0) + 1)), []
    )
    while len(model.trees) < max_trees:
        tree = Tree()
        for level in range(depth):
            splits = list(
                _find_best_splits(
                    _build_histograms(counts, model, tree, level), features
                )
            )
            if not splits:
                break
            for node, split, (left, right) in splits:
                tree.splits[node] = split
                tree.values |= {
                    2 * node: learning_rate * left,
                    2 * node + 1: learning_rate * right,
                }
        if not tree.splits:
            break
        model.trees.append(tree)
    return model


def _build_histograms(
    counts: DataFrame, model: BoostedTrees, tree: Tree, level: int
) -> list[Row]:
    """Collect the histograms for one tree level, sorted by ``node``, ``feature`` and ``bin``.

    ``pull`` is the sum of negative gradients and ``weight`` is the sum of Hessians.
    """
    node = expr(tree.sql({node_id: node_id for node_id in tree.values})).cast("int")
    return sorted(
        counts.withColumns({"node": node, "p": model.probability()})
        .filter(col("node") >= 2**level)
        .selectExpr(
            "node",
            "posexplode(array(bins.*)) AS (feature, bin)",
            "rows * (int(label) - p) AS pull",
            "rows * p * (1 - p) AS weight",
        )
        .groupBy("node", "feature", "bin")
        .agg(F.sum("pull").alias("pull"), F.sum("weight").alias("weight"))
        .collect()
    )


def _find_best_splits(
    histograms: list[Row], features: Sequence[str]
) -> Iterator[tuple]:
    """Yield each node with sufficient gain, its best split and its children's Newton steps."""
    for node, node_rows in groupby(histograms, lambda row: row.node):
        candidates = []
        for feature, feature_rows in groupby(node_rows, lambda row: row.feature):
            _, _, bins, grads, hessians = zip(*feature_rows)
            grad_sum, hess_sum = sum(grads), sum(hessians)
            split_points = zip(bins, bins[1:], accumulate(grads), accumulate(hessians))
            for left_bin, right_bin, grad, hess in split_points:
                left = grad / (hess + _L2)
                right = (grad_sum - grad) / (hess_sum - hess + _L2)
                gain = (
                    left * grad
                    + right * (grad_sum - grad)
                    - grad_sum**2 / (hess_sum + _L2)
                )
                split = features[feature], (left_bin + right_bin) // 2
                # Round the gain so that summation order does not break ties between splits.
                candidates.append((float(f"{gain:.9g}"), split, (left, right)))
        gain, split, steps = max(candidates, default=(0, None, None))
        if gain >= _MIN_GAIN:
            yield node, split, steps
