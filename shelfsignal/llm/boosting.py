"""Gradient-boosted trees that are fitted to a bounded sample and applied as a SQL expression."""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from shelfsignal.llm.fitting import sigmoid

MAX_FEATURE_VALUE = 63

_LEARNING_RATE = 0.3
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees over integer features from 0 to ``MAX_FEATURE``, one row per tree.

    The root is node 1. From node ``n`` a row goes to ``2n + 1`` if its ``features[n]``-th value
    exceeds ``cuts[n]``, else to ``2n``. The leaves' values add up to log-odds.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, trees: int, depth: int
    ) -> "BoostedTrees":
        """Fit each tree to the logistic loss that is left, by one Newton step."""
        shape = trees, 2**depth
        model = cls(np.zeros(shape, int), np.zeros(shape, int), np.zeros(shape))
        margins = np.zeros(len(rows))
        for features, cuts, leaves in zip(
            model.features, model.cuts, model.leaves, strict=True
        ):
            chances = sigmoid(margins)
            moments, nodes = (labels - chances, chances * (1 - chances)), np.ones(
                len(rows), int
            )
            for width in 2 ** np.arange(depth):
                level = slice(width, 2 * width)
                features[level], cuts[level] = _find_best_splits(
                    rows, nodes - width, width, moments
                )
                nodes = _route_to_children(rows, nodes, features, cuts)
            error, weight = (
                np.bincount(nodes - 2**depth, part, 2**depth) for part in moments
            )
            leaves[:] = _LEARNING_RATE * error / (weight + _LEAF_L2_PENALTY)
            margins += leaves[nodes - 2**depth]
        return model

    @property
    def depth(self) -> int:
        """The number of tests from a root to a leaf."""
        return self.leaves.shape[1].bit_length() - 1

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of each row of a sample."""
        margins = np.zeros(len(rows))
        for features, cuts, leaves in zip(
            self.features, self.cuts, self.leaves, strict=True
        ):
            nodes = np.ones(len(rows), int)
            for _ in range(self.depth):
                nodes = _route_to_children(rows, nodes, features, cuts)
            margins += leaves[nodes - 2**self.depth]
        return margins

    def margin_column(self, values: str) -> Column:
        """The log-odds of a column that holds an array of the features."""
        tables = zip(
            self.features.tolist(),
            self.cuts.tolist(),
            self.leaves.tolist(),
            strict=True,
        )
        trees = json.dumps(
            [{"features": f, "cuts": c, "leaves": v} for f, c, v in tables]
        )
        tree_type = "struct<features array<int>, cuts array<int>, leaves array<double>>"
        step = "2 * node + int(row[tree.features[node]] > tree.cuts[node])"
        leaf = f"aggregate(sequence(1, {self.depth}), 1, (node, level) -> {step}) - {2**self.depth}"
        add_tree = f"(margin, tree) -> margin + tree.leaves[{leaf}]"
        margin = (
            f"aggregate(from_json('{trees}', 'array<{tree_type}>'), 0D, {add_tree})"
        )
        # Unless they are bound to a variable, the optimizer computes the features at every node.
        return expr(f"transform(array({values}), row -> {margin})[0]")


def _route_to_children(
    rows: np.ndarray, nodes: np.ndarray, features: np.ndarray, cuts: np.ndarray
) -> np.ndarray:
    return 2 * nodes + (rows[np.arange(len(rows)), features[nodes]] > cuts[nodes])


def _find_best_splits(
    rows: np.ndarray,
    nodes: np.ndarray,
    width: int,
    moments: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """For each node of a level, the feature and cut that lower the loss most."""
    shape = width, rows.shape[1], MAX_FEATURE_VALUE + 1
    cells = np.ravel_multi_index(
        (nodes[:, None], np.arange(shape[1]), rows), shape
    ).ravel()
    error, weight = (
        np.bincount(cells, part.repeat(shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for part in moments
    )
    gains = error**2 / (weight + _LEAF_L2_PENALTY)
    gains += (error[..., -1:] - error) ** 2 / (
        weight[..., -1:] - weight + _LEAF_L2_PENALTY
    )
    return np.divmod(gains.reshape(width, -1).argmax(axis=1), shape[2])
