"""A conditional random field (CRF) with one binary variable per node of a forest.

Node potentials are linear in the features, and each edge has a 2 x 2 potential table that depends on the child's
kind. On a tree, one upward and one downward sum-product pass give exact marginals. Each pass is vectorized over
all nodes at the same depth, across all trees.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Per-node arrays: `parent` (-1 for a root), `depth`, `kind` (in [0, `n_kinds`)) and `features`."""

    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    features: np.ndarray
    n_kinds: int

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting with the roots."""
        return np.split(
            np.argsort(self.depth, kind="stable"),
            np.cumsum(np.bincount(self.depth))[:-1],
        )


@dataclass(frozen=True)
class TreeModel:
    """Log potentials: `node_weights` for the positive label, and `edge_weights` by kind, parent and child label."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return each node's marginal probability of the positive label."""
        return self.infer(forest)[0]

    def infer(self, forest: Forest) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the marginals, P(node = 1 | parent) for both parent states, and the log partition function."""
        log_beliefs = np.zeros((len(forest.parent), 2))
        log_beliefs[:, 1] = forest.features @ self.node_weights
        conditionals = np.zeros_like(log_beliefs)
        roots, *child_levels = forest.levels
        for nodes in reversed(child_levels):
            joint = self.edge_weights[forest.kind[nodes]] + log_beliefs[nodes, None, :]
            message = np.logaddexp(joint[:, :, 0], joint[:, :, 1])
            conditionals[nodes] = np.exp(joint[:, :, 1] - message)
            for state in (0, 1):
                np.add.at(
                    log_beliefs[:, state], forest.parent[nodes], message[:, state]
                )
        log_partition = np.logaddexp(log_beliefs[roots, 0], log_beliefs[roots, 1])
        marginals = np.zeros(len(log_beliefs))
        marginals[roots] = np.exp(log_beliefs[roots, 1] - log_partition)
        for nodes in child_levels:
            parent_probs = marginals[forest.parent[nodes]]
            marginals[nodes] = (1 - parent_probs) * conditionals[
                nodes, 0
            ] + parent_probs * conditionals[nodes, 1]
        return marginals, conditionals, log_partition.sum()


def train(
    forest: Forest, labels: np.ndarray, *, penalty: float = 0.1, steps: int = 200
) -> TreeModel:
    """Fit the weights by maximizing the conditional likelihood of `labels` with a Gaussian prior (L2 penalty).

    Log potentials for a negative child are fixed at zero. A child can therefore provide evidence for its parent but
    not against it, so many low-confidence paragraphs cannot cause their article to be rejected.
    """
    forest = replace(forest, features=forest.features.astype(float))
    children = np.flatnonzero(forest.parent >= 0)
    n_features = forest.features.shape[1]

    def build_model(weights: np.ndarray) -> TreeModel:
        return TreeModel(
            weights[:n_features], weights[n_features:].reshape(forest.n_kinds, 2, 2)
        )

    def compute_expected_counts(
        marginals: np.ndarray, conditionals: np.ndarray
    ) -> np.ndarray:
        """Return the expected feature count for each weight."""
        parent_probs = marginals[forest.parent[children]]
        child_probs = conditionals[children].T
        joint_probs = [
            0 * parent_probs,
            (1 - parent_probs) * child_probs[0],
            0 * parent_probs,
            parent_probs * child_probs[1],
        ]
        edge_counts = np.column_stack(
            [
                np.bincount(forest.kind[children], probs, forest.n_kinds)
                for probs in joint_probs
            ]
        )
        return np.concatenate([marginals @ forest.features, edge_counts.ravel()])

    observed = compute_expected_counts(
        labels.astype(float), np.column_stack([labels, labels]).astype(float)
    )

    def compute_loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, conditionals, log_partition = build_model(weights).infer(forest)
        loss = log_partition - weights @ observed + penalty / 2 * weights @ weights
        return (
            loss,
            compute_expected_counts(marginals, conditionals)
            - observed
            + penalty * weights,
        )

    return build_model(_minimise(compute_loss_and_grad, np.zeros(len(observed)), steps))


def _minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    weights: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run BFGS with a backtracking line search. With about 100 weights, a dense inverse Hessian is cheap."""
    loss, grad = loss_fn(weights)
    identity = np.eye(len(weights))
    inv_hessian = identity / max(1.0, np.linalg.norm(grad)) * 100
    for _ in range(max_iter):
        step = -inv_hessian @ grad
        while (trial := loss_fn(weights + step))[
            0
        ] > loss + 1e-4 * grad @ step and np.abs(step).max() > 1e-9:
            step /= 4
        grad_diff = trial[1] - grad
        weights, (loss, grad) = weights + step, trial
        if (curvature := grad_diff @ step) < 1e-9:
            break
        projection = identity - np.outer(step, grad_diff) / curvature
        inv_hessian = (
            projection @ inv_hessian @ projection.T + np.outer(step, step) / curvature
        )
    return weights
