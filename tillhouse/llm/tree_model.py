"""A conditional random field over trees, with exact inference by sum-product message passing.

Each node has a binary label. The pairwise potential between a node and its parent is a logistic
function of the node's features, with one set of weights per parent label. The unary potential is a
third linear function, scaled by the node's ``mass``. The masses of a tree sum to at most 1, so the
evidence propagated up from the leaves is bounded regardless of their number.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillhouse.llm.optimization import minimize_with_adam, sigmoid


@dataclass(frozen=True)
class Forest:
    """Trees stored as ``parent`` indices (-1 for roots) and (``node``, ``feature``) pairs."""

    parent: np.ndarray
    mass: np.ndarray
    node: np.ndarray
    feature: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting with the roots."""
        depth = np.append(self.parent >= 0, 0)
        ancestor = np.append(self.parent, -1)
        while ancestor.max() >= 0:
            depth = depth + depth[ancestor]
            ancestor = ancestor[ancestor]
        depth = depth[:-1]
        return np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )

    def activations(self, weights: np.ndarray) -> np.ndarray:
        columns = [
            np.bincount(self.node, w[self.feature], len(self.parent)) for w in weights.T
        ]
        return np.column_stack(columns).astype(float)


def log_potentials(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Return log potentials indexed by node, parent label and node label."""
    activations = forest.activations(weights)
    potentials = -np.logaddexp(0, activations[:, :2, None] * [1, -1])
    potentials[:, :, 1] += (forest.mass * activations[:, 2])[:, None]
    return potentials


def pair_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Return each node's marginal probabilities over (parent label, node label) pairs.

    Each root has a virtual parent with label 1.
    """
    potentials = log_potentials(forest, weights)
    child_messages = np.zeros((len(potentials) + 1, 2))
    conditionals = np.empty_like(potentials)
    for level in reversed(forest.levels):
        joint = potentials[level] + child_messages[level, None, :]
        upward_messages = np.logaddexp(joint[:, :, 0], joint[:, :, 1])
        conditionals[level] = np.exp(joint - upward_messages[:, :, None])
        np.add.at(child_messages, forest.parent[level], upward_messages)

    # The downward message is the parent's belief divided by the node's own upward message.
    belief = np.empty_like(child_messages)
    marginals = np.empty_like(potentials)
    belief[-1] = (0, 1)
    for level in forest.levels:
        marginals[level] = belief[forest.parent[level], :, None] * conditionals[level]
        belief[level] = marginals[level].sum(axis=1)
    return marginals


def fit_weights(
    forest: Forest,
    labels: np.ndarray,
    num_features: int,
    l2_penalty: float = 0.05,
    steps: int = 120,
) -> np.ndarray:
    """Fit the weights by maximum likelihood with L2 regularization."""
    observed = np.zeros((len(labels), 2, 2))
    observed[np.arange(len(labels)), np.append(labels, 1)[forest.parent], labels] = 1

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        residuals = pair_marginals(forest, weights) - observed
        probs = sigmoid(forest.activations(weights)[:, :2])
        pairwise_grads = residuals[:, :, 1] - residuals.sum(axis=2) * probs
        node_grads = [*pairwise_grads.T, forest.mass * residuals[:, :, 1].sum(axis=1)]
        columns = [
            np.bincount(forest.feature, grad[forest.node], num_features)
            for grad in node_grads
        ]
        return np.column_stack(columns) + l2_penalty * weights

    return minimize_with_adam(
        compute_gradient, np.zeros((num_features, 3)), steps, rate=0.4
    )
