"""A tree-structured conditional random field with exact sum-product inference.

Every node has a state. Each parent-child edge has a potential for every pair of states, which is
log-linear in the child's features. A root is treated as the child of a virtual node in state 0.
Trees are processed in batches, one depth level at a time.
"""

from __future__ import annotations

import numpy as np


class Forest:
    """A set of trees defined by each node's parent index (-1 for roots) and depth."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        by_depth = np.argsort(depths, kind="stable")
        self.parents = parents
        self.levels = np.split(by_depth, np.flatnonzero(np.diff(depths[by_depth])) + 1)

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree, including the node itself."""
        sums = values.astype(float)
        for level in self.levels[:0:-1]:
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def any_above(self, flags: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is flagged."""
        propagated = flags.copy()
        for level in self.levels[1:]:
            propagated[level] |= propagated[self.parents[level]]
        return propagated


def edge_marginals(forest: Forest, log_potentials: np.ndarray) -> np.ndarray:
    """Compute marginals [node, parent state, node state] from log potentials of the same shape."""
    n_nodes, n_states, _ = log_potentials.shape
    # The extra last row represents the virtual parent of the roots.
    child_messages = np.zeros((n_nodes + 1, n_states))
    conditionals = np.empty_like(log_potentials)
    for level in reversed(forest.levels):
        scores = log_potentials[level] + child_messages[level, None, :]
        max_score = scores.max(axis=2, keepdims=True)
        weights = np.exp(scores - max_score)
        total = weights.sum(axis=2, keepdims=True)
        conditionals[level] = weights / total
        np.add.at(
            child_messages, forest.parents[level], (max_score + np.log(total))[:, :, 0]
        )

    beliefs = np.zeros((n_nodes + 1, n_states))
    beliefs[-1, 0] = 1
    for level in forest.levels:
        beliefs[level] = np.einsum(
            "np,nps->ns", beliefs[forest.parents[level]], conditionals[level]
        )
    return beliefs[forest.parents, :, None] * conditionals


def state_marginals(
    forest: Forest, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute marginals [node, state] given `weights` [feature, parent state, node state]."""
    return edge_marginals(forest, np.tensordot(features, weights, 1)).sum(axis=1)


def fit(
    forest: Forest,
    features: np.ndarray,
    labels: np.ndarray,
    n_states: int,
    n_steps: int = 80,
    l2_penalty: float = 0.1,
) -> np.ndarray:
    """Fit zero-initialized weights with Adam to maximize the L2-regularized log-likelihood."""
    observed = np.zeros((len(labels), n_states, n_states))
    observed[np.arange(len(labels)), np.append(labels, 0)[forest.parents], labels] = 1
    weights, moment1, moment2 = np.zeros((3, features.shape[1], n_states, n_states))
    for step in range(1, n_steps + 1):
        expected = edge_marginals(forest, np.tensordot(features, weights, 1))
        gradient = (
            np.tensordot(features.T, observed - expected, 1) - l2_penalty * weights
        )
        moment1 = 0.8 * moment1 + 0.2 * gradient
        moment2 = 0.8 * moment2 + 0.2 * gradient**2
        bias_correction = 1 - 0.8**step
        lr = 0.2 * (1 - (step - 1) / n_steps)
        weights = weights + lr * (moment1 / bias_correction) / (
            np.sqrt(moment2 / bias_correction) + 1e-8
        )
    return weights
