"""A tree-structured conditional random field (Lafferty, McCallum and Pereira, 2001), batched over many trees.

A node's potential is the sum of its feature weights, and an edge has one potential per pair of parent and child states.
Sum-product message passing, with an upward and a downward pass, gives exact marginals. All nodes at the same depth are
processed in one vectorised step.
"""

from collections.abc import Sequence
from itertools import cycle
from typing import NamedTuple, Self

import numpy as np

from slotwise.llm.arrays import find_run_starts
from slotwise.llm.fitting import minimise_with_adam, softmax


def group_nodes_by_depth(depth: np.ndarray) -> list[np.ndarray]:
    """Return node indices grouped by depth, starting at depth 1."""
    order = np.argsort(depth, kind="stable")
    return np.split(order, find_run_starts(depth[order])[1:])[1:]


class Forest(NamedTuple):
    """A batch of trees, storing each node's parent, parent edge type and feature indices."""

    parent: np.ndarray
    edge_kind: np.ndarray
    features: np.ndarray
    levels: list[np.ndarray]


class TreeModel(NamedTuple):
    """Log-potentials, indexed by (feature, state) for nodes and (edge type, parent state, child state) for edges."""

    feature_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state marginals and its pairwise (parent state, node state) marginals."""
        scores = self.feature_weights[forest.features].sum(axis=1)
        edge_beliefs = np.zeros((*scores.shape, scores.shape[1]))
        potentials = np.exp(self.edge_weights)
        for nodes in reversed(forest.levels):
            joint = (
                potentials[forest.edge_kind[nodes]] * softmax(scores[nodes])[:, None, :]
            )
            message = joint.sum(axis=2)
            np.add.at(scores, forest.parent[nodes], np.log(message))
            edge_beliefs[nodes] = joint / message[:, :, None]

        # The downward message is the parent's belief divided by the child's upward message. The division is done above.
        beliefs = softmax(scores)
        for nodes in forest.levels:
            edge_beliefs[nodes] *= beliefs[forest.parent[nodes]][:, :, None]
            beliefs[nodes] = edge_beliefs[nodes].sum(axis=1)
        return beliefs, edge_beliefs

    def gradients(
        self, forest: Forest, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the negative log-likelihood of ``states``: expected minus observed counts."""
        beliefs, edge_beliefs = self.marginals(forest)
        children = np.flatnonzero(forest.parent >= 0)
        beliefs[np.arange(len(states)), states] -= 1
        edge_beliefs[children, states[forest.parent[children]], states[children]] -= 1
        occurrence_grads = np.repeat(beliefs, forest.features.shape[1], axis=0)
        feature_grads = [
            np.bincount(forest.features.ravel(), column, len(self.feature_weights))
            for column in occurrence_grads.T
        ]
        edge_grads = [
            edge_beliefs[forest.edge_kind == kind].sum(axis=0)
            for kind in range(len(self.edge_weights))
        ]
        return np.stack(feature_grads, axis=1), np.stack(edge_grads)

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Forest, np.ndarray]],
        shape: tuple[int, int, int],
        steps: int = 400,
        l2_penalty: float = 0.01,
    ) -> Self:
        """Fit to labelled states by L2-regularised maximum likelihood. ``shape`` is (features, edge types, states)."""
        n_features, n_edge_kinds, n_states = shape
        model = cls(
            np.zeros((n_features, n_states)),
            np.zeros((n_edge_kinds, n_states, n_states)),
        )
        batch_iter = cycle(batches)

        def compute_gradients() -> list[np.ndarray]:
            return [
                gradient + l2_penalty * weights
                for gradient, weights in zip(model.gradients(*next(batch_iter)), model)
            ]

        minimise_with_adam(model, compute_gradients, steps, rate=0.2)
        return model
