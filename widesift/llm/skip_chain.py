"""A skip-chain conditional random field (Sutton and McCallum, 2004) over a batch of texts.

Chain edges link adjacent tokens, and skip edges link distant mentions of the same word. All skip
edges share one potential, which learns that mentions agree on their label. They also create cycles,
so marginals come from loopy belief propagation. Arrays have a row per label and a column per token.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Messages propagate one edge per iteration. A fixed count keeps texts in a batch independent.
N_ITERATIONS = 8
_MIN_LOG_SCORE = -30


class Graph(NamedTuple):
    """Feature ids per token, text boundary offsets, and the endpoints of each skip edge."""

    features: Sequence[np.ndarray]
    bounds: np.ndarray
    skips: np.ndarray


class Weights(NamedTuple):
    """Log potentials: feature by label, label by next label, label by linked label (symmetric)."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def over(cls, params: np.ndarray, n_labels: int) -> "Weights":
        """Split a flat parameter vector into views of the three weight matrices."""
        return cls(*np.split(params.reshape(-1, n_labels), [-2 * n_labels, -n_labels]))


class Beliefs:
    """Messages and marginals of a graph after ``N_ITERATIONS`` parallel sum-product updates."""

    def __init__(self, graph: Graph, weights: Weights):
        self._graph = graph
        self._chain = np.exp(weights.chain)
        self._skip = np.exp(weights.skip)
        scores = np.ascontiguousarray(
            sum(weights.unary.take(f, axis=0) for f in graph.features).T
        )
        evidence = _softmax(scores)
        is_nonempty = np.diff(graph.bounds) > 0
        first_tokens = graph.bounds[:-1][is_nonempty]
        self._lasts = graph.bounds[1:][is_nonempty] - 1
        # Each text is padded with two virtual tokens of label 0, through which no message passes.
        start_msg = _normalise(self._chain.T[:, :1])
        end_msg = _normalise(self._chain[:, :1])

        skip_nodes, endpoints = np.unique(graph.skips.ravel(), return_inverse=True)
        skip_node_scores = scores[:, skip_nodes]
        forward = np.ones_like(evidence)
        backward = np.ones_like(evidence)
        log_skip_msgs, log_skip_sum = (
            np.zeros((len(scores), len(endpoints)), scores.dtype),
            0,
        )
        for _ in range(N_ITERATIONS):
            forward[:, 1:] = _normalise(self._chain.T @ (evidence * forward))[:, :-1]
            backward[:, :-1] = _normalise(self._chain @ (evidence * backward))[:, 1:]
            forward[:, first_tokens], backward[:, self._lasts] = start_msg, end_msg
            log_chain_msgs = np.log(
                forward.take(skip_nodes, axis=1) * backward.take(skip_nodes, axis=1)
            )
            log_beliefs = (skip_node_scores + log_chain_msgs + log_skip_sum).take(
                endpoints, axis=1
            )
            self._offers = _softmax(log_beliefs - log_skip_msgs)
            log_skip_msgs = np.roll(
                np.log(self._skip @ self._offers), len(endpoints) // 2, axis=1
            )
            log_skip_sum = np.array(
                [np.bincount(endpoints, row) for row in log_skip_msgs], scores.dtype
            )
            evidence[:, skip_nodes] = _softmax(skip_node_scores + log_skip_sum)
        self._rightward = evidence * forward
        self._leftward = evidence * backward
        self.marginals = _normalise(self._rightward * backward)

    def gradient(self, labels: np.ndarray, n_features: int) -> np.ndarray:
        """Return the flattened negative log-likelihood gradient: expected minus observed counts."""
        one_hot = np.eye(len(self.marginals), dtype=self.marginals.dtype)[:, labels]
        errors = np.tile(self.marginals - one_hot, len(self._graph.features))
        feature_ids = np.concatenate(self._graph.features)
        unary_grad = np.array(
            [np.bincount(feature_ids, row, n_features) for row in errors]
        ).T

        left = np.delete(np.arange(len(labels)), self._lasts)
        chain_grad = _sum_edge_marginals(
            self._rightward[:, left], self._chain, self._leftward[:, left + 1]
        )
        chain_grad -= one_hot[:, left] @ one_hot[:, left + 1].T

        src_beliefs, dst_beliefs = np.split(self._offers, 2, axis=1)
        skip_grad = _sum_edge_marginals(src_beliefs, self._skip, dst_beliefs)
        skip_grad -= (
            one_hot[:, self._graph.skips[0]] @ one_hot[:, self._graph.skips[1]].T
        )
        return np.vstack(
            [unary_grad, chain_grad, (skip_grad + skip_grad.T) / 2]
        ).ravel()


def fit(
    batches: Sequence[tuple[Graph, np.ndarray]],
    n_features: int,
    n_labels: int,
    epochs: int,
    learning_rate: float = 0.8,
    l2_penalty: float = 0.01,
) -> np.ndarray:
    """Fit flattened ``Weights`` using AdaGrad with an L2 penalty, one step per labelled graph."""
    params = np.zeros((n_features + 2 * n_labels) * n_labels, np.float32)
    squared_grad_sum = np.ones(len(params))
    for graph, labels in list(batches) * epochs:
        beliefs = Beliefs(graph, Weights.over(params, n_labels))
        grad = beliefs.gradient(labels, n_features) + l2_penalty * params
        squared_grad_sum += grad**2
        params -= learning_rate * grad / np.sqrt(squared_grad_sum)
    return params


def _sum_edge_marginals(
    src_beliefs: np.ndarray, potential: np.ndarray, dst_beliefs: np.ndarray
) -> np.ndarray:
    """Sum pairwise marginals over edges, given each endpoint's belief excluding that edge."""
    return potential * (
        src_beliefs
        / (src_beliefs * (potential @ dst_beliefs)).sum(axis=0)
        @ dst_beliefs.T
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    return _normalise(np.exp(np.maximum(scores - scores.max(axis=0), _MIN_LOG_SCORE)))


def _normalise(columns: np.ndarray) -> np.ndarray:
    return columns / columns.sum(axis=0)
