"""A conditional random field on a ``TokenGraph``, with loopy belief propagation.

All edges of the same type share one pairwise potential matrix. Training maximizes the likelihood
by gradient descent on its negative log, using beliefs to approximate the exact marginals.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from waybill.llm.kernels.arrays import find_sorted, lengths_to_offsets
from waybill.llm.kernels.learning import Adam, softmax
from waybill.llm.kernels.token_graph import EDGE_TYPES, TokenGraph

MESSAGE_PASSING_ROUNDS = 8
# Bias added to label 0, so that nodes with only unseen features default to that label.
DEFAULT_LABEL_SCORE = 5.0
MIN_DOC_FREQUENCY = 3
EPOCHS = 14
LEARNING_RATE = 0.05
WEIGHT_DECAY = 0.01


@dataclass(frozen=True)
class SkipChainCrf:
    """A skip-chain CRF for token labelling.

    ``weights`` has one row per label, one column per sorted feature, and a final zero column for
    unseen features. ``potentials`` is indexed by edge type, source label and target label.
    """

    features: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return approximate marginal probabilities with shape (labels, nodes)."""
        return self._propagate(find_sorted(self.features, graph.features), graph.edges)[
            0
        ]

    def gradients(self, feature_ids, edges, labels) -> list[np.ndarray]:
        """Return the negative log-likelihood gradients for ``weights`` and ``potentials``."""
        errors, cavities = self._propagate(feature_ids, edges)
        errors[labels, np.arange(len(labels))] -= 1
        size = self.weights.shape[1]
        weight_grads = np.stack(
            [
                np.bincount(feature_ids.ravel(), np.tile(row, len(feature_ids)), size)
                for row in errors
            ]
        )
        weight_grads[:, -1] = 0

        potential_grads = np.zeros_like(self.potentials)
        for edge_type, (source, target) in enumerate(cavities):
            factor = np.exp(self.potentials[edge_type])
            normalizers = (source * (factor @ target)).sum(0)
            potential_grads[edge_type] = factor * (source / normalizers @ target.T)
            np.subtract.at(
                potential_grads[edge_type], tuple(labels[edges[edge_type]]), 1
            )
        return [weight_grads, potential_grads]

    def _propagate(self, feature_ids: np.ndarray, edges: Sequence[np.ndarray]):
        """Run belief propagation and return node beliefs and cavity distributions per edge type.

        A cavity distribution is an endpoint's belief excluding the message along that edge.
        """
        scores = sum(self.weights.take(template, axis=1) for template in feature_ids)
        scores[0] += DEFAULT_LABEL_SCORE
        linked_nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        edge_slices = [
            slice(*bounds)
            for bounds in pairwise(
                lengths_to_offsets([pairs.shape[1] for pairs in edges])
            )
        ]
        factors = np.exp(self.potentials)
        unary_scores = beliefs = scores.take(linked_nodes, axis=1)
        messages = np.zeros((len(scores), *endpoints.shape), np.float32)
        for _ in range(MESSAGE_PASSING_ROUNDS):
            cavity = softmax(beliefs.take(endpoints, axis=1) - messages, axis=0)
            for edge_slice, factor in zip(edge_slices, factors):
                messages[:, 0, edge_slice] = factor @ cavity[:, 1, edge_slice]
                messages[:, 1, edge_slice] = factor.T @ cavity[:, 0, edge_slice]
            np.log(messages, out=messages)
            sums = [
                np.bincount(endpoints.ravel(), row.ravel(), len(linked_nodes))
                for row in messages
            ]
            beliefs = unary_scores + np.array(sums, np.float32)
        cavity = softmax(beliefs.take(endpoints, axis=1) - messages, axis=0)
        scores[:, linked_nodes] = beliefs
        return softmax(scores, axis=0), [
            (cavity[:, 0, s], cavity[:, 1, s]) for s in edge_slices
        ]


def train(
    graphs: Sequence[TokenGraph], labels: Sequence[np.ndarray], label_count: int
) -> SkipChainCrf:
    """Fit a model to graphs and their node labels. Each graph is one batch."""
    features = _select_frequent_features(graphs)
    model = SkipChainCrf(
        features,
        np.zeros((label_count, len(features) + 1), np.float32),
        np.zeros((len(EDGE_TYPES), label_count, label_count), np.float32),
    )
    params = [model.weights, model.potentials]
    optimizer = Adam(params, LEARNING_RATE)
    feature_ids = [find_sorted(features, graph.features) for graph in graphs]
    for _ in range(EPOCHS):
        for graph, graph_feature_ids, graph_labels in zip(graphs, feature_ids, labels):
            gradients = model.gradients(graph_feature_ids, graph.edges, graph_labels)
            optimizer.step(
                [grad + WEIGHT_DECAY * param for grad, param in zip(gradients, params)]
            )
    return model


def _select_frequent_features(graphs: Sequence[TokenGraph]) -> np.ndarray:
    """Return features found in at least ``MIN_DOC_FREQUENCY`` texts, to limit overfitting."""
    doc_features = []
    for graph in graphs:
        _, first_indices = np.unique(
            graph.features + (graph.texts.astype(np.uint64) << 40), True
        )
        doc_features.append(graph.features.ravel()[first_indices])
    features, doc_frequencies = np.unique(
        np.concatenate(doc_features), return_counts=True
    )
    return features[doc_frequencies >= MIN_DOC_FREQUENCY]
