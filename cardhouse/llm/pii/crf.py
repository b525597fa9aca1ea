"""A skip-chain conditional random field (Sutton and McCallum, 2004) with loopy belief propagation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cardhouse.llm.common.fitting import maximize_with_adam

CHAIN, SKIP = EDGE_KINDS = range(2)
SWEEPS, DAMPING = 20, 0.3
STEPS, RATE, WEIGHT_DECAY = 60, 0.4, 0.3


@dataclass(frozen=True)
class Graph:
    """A CRF graph: an `allowed` label mask per node, `observed` (node, feature) pairs, and (from, to, kind) `edges`."""

    allowed: np.ndarray
    observed: np.ndarray
    edges: np.ndarray

    @classmethod
    def union(cls, graphs: Sequence["Graph"]) -> "Graph":
        """Return the disjoint union of the graphs, so they can be processed in one batch."""
        node_offsets = np.cumsum([0, *(len(graph.allowed) for graph in graphs)])
        return cls(
            np.concatenate([graph.allowed for graph in graphs]),
            np.concatenate(
                [
                    graph.observed + (offset, 0)
                    for graph, offset in zip(graphs, node_offsets)
                ]
            ),
            np.concatenate(
                [
                    graph.edges + (offset, offset, 0)
                    for graph, offset in zip(graphs, node_offsets)
                ]
            ),
        )


@dataclass(frozen=True)
class SkipChainField:
    """CRF log potentials: `emissions` by (feature, label) and `couplings` by (edge kind, source label, target label)."""

    emissions: np.ndarray
    couplings: np.ndarray

    @classmethod
    def fit(
        cls, graph: Graph, labels: np.ndarray, num_features: int
    ) -> "SkipChainField":
        """Maximize the conditional likelihood under a Gaussian prior, approximating marginals with beliefs."""
        num_labels = graph.allowed.shape[1]
        one_hot = np.eye(num_labels)[labels]
        (nodes, feature_ids), (sources, targets, kinds) = (
            graph.observed.T,
            graph.edges.T,
        )

        def unpack(weights: np.ndarray) -> SkipChainField:
            return cls(
                weights[:num_features],
                weights[num_features:].reshape(len(EDGE_KINDS), num_labels, num_labels),
            )

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            model = unpack(weights)
            gradient = -WEIGHT_DECAY * weights
            beliefs, cavity_beliefs = model._propagate(graph)
            np.add.at(gradient, feature_ids, (one_hot - beliefs)[nodes])
            for kind in EDGE_KINDS:
                edge_mask = kinds == kind
                potential = np.exp(model.couplings[kind])
                left, right = cavity_beliefs[:, edge_mask]
                expected_counts = (
                    (left / (left @ potential * right).sum(axis=1, keepdims=True)).T
                    @ right
                    * potential
                )
                unpack(gradient).couplings[kind] += (
                    one_hot[sources[edge_mask]].T @ one_hot[targets[edge_mask]]
                    - expected_counts
                )
            return gradient

        return unpack(
            maximize_with_adam(
                compute_gradient,
                np.zeros((num_features + len(EDGE_KINDS) * num_labels, num_labels)),
                STEPS,
                RATE,
            )
        )

    def beliefs(self, graph: Graph) -> np.ndarray:
        """Return each node's label probabilities, which are exact if the graph has no cycles or long paths."""
        return self._propagate(graph)[0]

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Run damped sum-product belief propagation and return the node beliefs and cavity beliefs.

        Cavity beliefs are the beliefs at both endpoints of each edge, excluding that edge's messages.
        The iteration count is fixed, so a document's beliefs do not depend on the others in its batch.
        """
        (nodes, feature_ids), endpoints, kinds = (
            graph.observed.T,
            graph.edges[:, :2].T,
            graph.edges[:, 2],
        )
        unary_scores = np.where(
            graph.allowed,
            _sum_by_node(self.emissions[feature_ids], nodes, len(graph.allowed)),
            -np.inf,
        )
        messages = np.zeros((2, len(kinds), unary_scores.shape[1]))
        potentials = [
            (np.flatnonzero(kinds == kind), np.exp(self.couplings[kind]))
            for kind in EDGE_KINDS
        ]
        for _ in range(SWEEPS):
            log_beliefs = unary_scores + _sum_by_node(
                messages.reshape(-1, unary_scores.shape[1]),
                endpoints.ravel(),
                len(unary_scores),
            )
            cavity_beliefs = _softmax(log_beliefs[endpoints] - messages)
            messages *= DAMPING
            for edge_idx, potential in potentials:
                messages[0, edge_idx] += (1 - DAMPING) * np.log(
                    cavity_beliefs[1, edge_idx] @ potential.T
                )
                messages[1, edge_idx] += (1 - DAMPING) * np.log(
                    cavity_beliefs[0, edge_idx] @ potential
                )
        return _softmax(log_beliefs), cavity_beliefs


def _sum_by_node(values: np.ndarray, nodes: np.ndarray, num_nodes: int) -> np.ndarray:
    return np.stack(
        [np.bincount(nodes, column, num_nodes) for column in values.T], axis=1
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
