"""Gradient-boosted trees over integer features, evaluated as a Spark expression."""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit

from tapeworks.llm.factorization import sigmoid
from tapeworks.llm.pii.lists import bind_once

ROUNDS = 50
DEPTH = 5
_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0

# Histogram bins per feature. Values at or above this are clipped into the last bin.
_NUM_BINS = 64


@dataclass(frozen=True)
class Tree:
    """A perfect binary tree in level order. A row goes right if its ``feature`` exceeds ``cut``."""

    feature: list[int]
    cut: list[int]
    leaf: list[float]

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted leaf value for each row."""
        node = np.zeros(len(rows), int)
        for _ in range(len(self.cut).bit_length()):
            feature_values = rows[np.arange(len(rows)), np.take(self.feature, node)]
            node = 2 * node + 1 + (feature_values > np.take(self.cut, node))
        return np.take(self.leaf, node - len(self.cut))


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees of equal ``depth`` whose leaf values sum to the log odds of class 1."""

    trees: tuple[Tree, ...]
    depth: int

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        rounds: int = ROUNDS,
        depth: int = DEPTH,
    ) -> "BoostedTrees":
        """Fit the ensemble, taking one Newton step on the logistic loss per boosting round."""
        trees, margins = [], np.zeros(len(rows))
        binned_rows = np.clip(rows, 0, _NUM_BINS - 1)
        for _ in range(rounds):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(binned_rows, labels - probs, probs * (1 - probs), depth)
            )
            margins += trees[-1].leaves(rows)
        return cls(tuple(trees), depth)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the raw margin (the sum of all tree outputs) for each row."""
        return np.sum([tree.leaves(rows) for tree in self.trees], axis=0)

    def margin(self, feature_vector: Column) -> Column:
        """Compute :meth:`margins` for an array column. Trees are data, to keep the plan small."""
        trees = from_json(
            lit(json.dumps([asdict(tree) for tree in self.trees])),
            "array<struct<feature: array<int>, cut: array<int>, leaf: array<double>>>",
        )

        def predict_tree(tree: Column, row: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (row[tree["feature"][node]] > tree["cut"][node]).cast("int")
                )

            leaf_node = aggregate(lit(list(range(self.depth))), lit(0), descend)
            return tree["leaf"][leaf_node - (2**self.depth - 1)]

        def sum_predictions(row: Column) -> Column:
            return aggregate(
                trees, lit(0.0), lambda acc, tree: acc + predict_tree(tree, row)
            )

        return bind_once(feature_vector, sum_predictions)


def _grow_tree(
    binned_rows: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    """Grow a tree level by level, choosing splits from histograms over node, feature and bin."""
    num_rows, num_features = binned_rows.shape
    node = np.zeros(num_rows, int)
    features, thresholds = [], []
    for level in range(depth):
        shape = 2**level, num_features, _NUM_BINS
        bin_indices = (
            (node[:, None] * num_features + np.arange(num_features)) * _NUM_BINS
            + binned_rows
        ).ravel()
        residual_sum, hessian_sum = (
            np.bincount(bin_indices, np.repeat(values, num_features), np.prod(shape))
            .reshape(shape)
            .cumsum(2)
            for values in (residuals, hessians)
        )
        gain = residual_sum**2 / (hessian_sum + _L2_PENALTY)
        gain += (residual_sum[..., -1:] - residual_sum) ** 2 / (
            hessian_sum[..., -1:] - hessian_sum + _L2_PENALTY
        )
        feature, threshold = np.divmod(
            gain[..., :-1].reshape(2**level, -1).argmax(axis=1), _NUM_BINS - 1
        )
        node = 2 * node + (
            binned_rows[np.arange(num_rows), feature[node]] > threshold[node]
        )
        features += feature.tolist()
        thresholds += threshold.tolist()
    residual_sum, hessian_sum = (
        np.bincount(node, values, 2**depth) for values in (residuals, hessians)
    )
    return Tree(
        features,
        thresholds,
        (_LEARNING_RATE * residual_sum / (hessian_sum + _L2_PENALTY)).round(6).tolist(),
    )
