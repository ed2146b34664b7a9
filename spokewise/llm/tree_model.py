"""A tree-structured conditional random field (CRF) with binary node labels.

A node's features score the four (parent label, node label) pairs. One upward and one downward pass of
sum-product message passing give exact marginals. Trees are processed in batches, one level at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Trees stored as flat arrays of each node's parent index (-1 for a root), depth and feature indices."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray

    @classmethod
    def join(cls, trees: Sequence[Forest]) -> Forest:
        """Concatenate several forests into one."""
        offsets = np.cumsum([0, *(len(tree.parents) for tree in trees)])
        parents = [
            np.where(tree.parents < 0, -1, tree.parents + offset)
            for tree, offset in zip(trees, offsets)
        ]
        depths = [tree.depths for tree in trees]
        features = [tree.features for tree in trees]
        return cls(
            np.concatenate(parents), np.concatenate(depths), np.concatenate(features)
        )

    def levels(self) -> list[np.ndarray]:
        """Return node indices grouped by depth, starting with the roots."""
        return np.split(
            np.argsort(self.depths, kind="stable"),
            np.cumsum(np.bincount(self.depths))[:-1],
        )


def edge_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Compute marginals indexed by (node, parent label, node label). Roots have a virtual parent labelled 1."""
    potentials = weights[forest.features].sum(axis=1)
    levels = forest.levels()
    # Both arrays have an extra last row for the virtual parent of all roots.
    child_messages, marginals = np.zeros((2, len(potentials) + 1, 2))
    marginals[-1, 1] = 1
    joint = np.empty_like(potentials)
    for nodes in reversed(levels):
        scores = potentials[nodes] + child_messages[nodes, None, :]
        message = np.logaddexp(scores[..., 0], scores[..., 1])
        joint[nodes] = np.exp(scores - message[..., None])
        np.add.at(child_messages, forest.parents[nodes], message)
    for nodes in levels:
        joint[nodes] *= marginals[forest.parents[nodes], :, None]
        marginals[nodes] = joint[nodes].sum(axis=1)
    return joint


def likelihood_gradient(
    forest: Forest, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood gradient: observed minus expected counts per feature and label pair."""
    residuals = -edge_marginals(forest, weights)
    residuals[np.arange(len(labels)), np.append(labels, 1)[forest.parents], labels] += 1
    feature_residuals = np.repeat(
        residuals.reshape(-1, 4), forest.features.shape[1], axis=0
    )
    sums = [
        np.bincount(forest.features.ravel(), pair_residuals, len(weights))
        for pair_residuals in feature_residuals.T
    ]
    return np.stack(sums, axis=1).reshape(weights.shape)


def fit_weights(
    batches: Sequence[tuple[Forest, np.ndarray]],
    num_features: int,
    *,
    epochs: int,
    learning_rate: float = 0.2,
    penalty: float = 1.0,
) -> np.ndarray:
    """Fit feature weights with AdaGrad, maximising the L2-penalised log-likelihood of the labelled batches."""
    weights = np.zeros((num_features, 2, 2))
    sum_squared_gradients = np.ones((num_features, 2, 2))
    for _ in range(epochs):
        for forest, labels in batches:
            gradient = (
                likelihood_gradient(forest, labels, weights)
                - penalty / len(batches) * weights
            )
            sum_squared_gradients += gradient**2
            weights += learning_rate * gradient / np.sqrt(sum_squared_gradients)
    return weights
