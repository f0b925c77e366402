"""Small classifiers trained on examples that Spark has aggregated into counts per distinct feature vector."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettrail.llm.expressions import typed_literal


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_logistic(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    prior: np.ndarray,
    stiffness: float,
) -> list[float]:
    """Fit logistic regression by Newton's method, L2-regularised towards ``prior``. Returns ``prior`` given no data."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return (
            totals @ np.logaddexp(0, margins)
            - positives @ margins
            + stiffness / 2 * ((weights - prior) ** 2).sum()
        )

    weights = prior.astype(float)
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (totals * probs - positives) + stiffness * (
            weights - prior
        )
        hessian = (
            features.T * (totals * probs * (1 - probs))
        ) @ features + stiffness * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < 1e-7:
            break
        weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=loss
        )
    return weights.tolist()


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees over binary features packed into an integer bitmask."""

    depth: int
    trees: list[dict[str, list]]
    """Complete trees in heap order: ``splits`` holds each internal node's feature bit, and ``values`` the leaf values."""

    @classmethod
    def fit(
        cls,
        feature_bits: np.ndarray,
        positives: np.ndarray,
        totals: np.ndarray,
        n_trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.3,
        l2_penalty: float = 1.0,
    ) -> "BoostedTrees":
        """Fit each tree to the gradient and Hessian of the current ensemble's log-loss."""
        features = (feature_bits[:, None] >> np.arange(63)) & 1
        margins, trees = np.zeros(len(feature_bits)), []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            gradient, hessian = totals * probs - positives, totals * probs * (1 - probs)
            nodes = np.zeros(len(feature_bits), int)
            splits = []
            for node in range(2**depth - 1):
                in_node = nodes == node
                child_masks = (features[in_node], 1 - features[in_node])
                gains = sum(
                    (gradient[in_node] @ mask) ** 2
                    / (hessian[in_node] @ mask + l2_penalty)
                    for mask in child_masks
                )
                splits.append(int(gains.argmax()))
                nodes[in_node] = 2 * node + 1 + features[in_node, splits[-1]]
            leaves = nodes - len(splits)
            leaf_gradients, leaf_hessians = (
                np.bincount(leaves, terms, 2**depth) for terms in (gradient, hessian)
            )
            leaf_values = -learning_rate * leaf_gradients / (leaf_hessians + l2_penalty)
            margins += leaf_values[leaves]
            trees.append({"splits": splits, "values": leaf_values.tolist()})
        return cls(depth, trees)

    def margin(self, feature_bits: Column) -> Column:
        """Predict log-odds for a column of feature bitmasks, using only built-in Spark functions."""

        def add_tree_score(margin: Column, tree: Column) -> Column:
            levels = F.sequence(F.lit(1), F.lit(self.depth))
            node = F.aggregate(
                levels,
                F.lit(0),
                lambda node, _: 2 * node
                + 1
                + F.getbit(feature_bits, tree.splits[node]),
            )
            return margin + tree["values"][node - (2**self.depth - 1)]

        trees = typed_literal(
            self.trees, "array<struct<splits: array<int>, values: array<double>>>"
        )
        return F.aggregate(trees, F.lit(0.0), add_tree_score)
