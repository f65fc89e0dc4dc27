"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Skip edges create cycles, so both training and inference use loopy belief propagation for marginals.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wellpanel.llm import arrays

NO_FEATURE = 0

_MAX_SWEEPS = 20
_MIN_PRIOR = 0.05
_MIN_SUPPORT = 10
_MIN_PRECISION = 0.5
_MIN_CUE_PRECISION = 0.9
_CONVERGENCE_TOLERANCE = 0.01
_STEP = 3
_DISALLOWED_LOGIT = -1000
_MIN_FEATURE_COUNT = 3


class Graph(NamedTuple):
    """Nodes and edges for a batch of documents.

    ``features`` has a row of hashes per feature template, ``allowed`` a row of booleans per label,
    and both have a column per node. ``chains`` and ``skips`` hold the source (earlier) and target
    (later) nodes for each edge type. Edges of one type share their potentials, and a node is the
    target of at most one of them. At the ``cued`` nodes, all features after the first are cues,
    which may raise a label's score but never lower it.
    """

    features: np.ndarray
    allowed: np.ndarray
    chains: list[tuple[np.ndarray, np.ndarray]]
    skips: list[tuple[np.ndarray, np.ndarray]]
    cued: np.ndarray = np.empty(0, np.int64)

    @property
    def edges(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """All chain and skip edges, grouped by edge type."""
        return self.chains + self.skips


@dataclass
class SkipChainCrf:
    """A CRF with label weights per known feature and pairwise potentials per edge type.

    In ``weights``, the row for label 0 and the last column (unknown features) are always zero.
    """

    features: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        n_labels: int,
        n_steps: int = 60,
        l1: float = 0.3,
    ) -> SkipChainCrf:
        """Maximise the likelihood of the nodes' ``labels`` using AdaGrad with an ``l1`` penalty.

        Edges may only penalise disagreement, the features of the first template must favour label
        0, and a feature may have a positive weight for another label only if it mostly occurs with
        that label. Otherwise repetition alone could give a token a label. Cues require higher
        precision, since no negative weights offset them.
        """
        features, counts = np.unique(graph.features, return_counts=True)
        features = features[(counts >= _MIN_FEATURE_COUNT) & (features != NO_FEATURE)]
        crf = cls(
            features,
            np.zeros((n_labels, len(features) + 1), np.float32),
            np.zeros((len(graph.edges), n_labels, n_labels), np.float32),
        )
        feature_idx = crf._rows(graph)
        one_hot_labels = np.eye(n_labels, dtype=np.float32)[:, labels]
        parameters = [crf.weights[:, :-1], crf.potentials]
        grad_sq_sums = [np.ones_like(param) for param in parameters]
        messages = crf._no_messages(graph)
        support = crf._by_feature(feature_idx, one_hot_labels)
        is_cue = np.isin(features, graph.features[1:, graph.cued])
        min_precision = np.where(is_cue, _MIN_CUE_PRECISION, _MIN_PRECISION)
        is_predictive = (support >= _MIN_SUPPORT) & (
            support >= min_precision * support.sum(axis=0)
        )
        lower_bounds = np.where(is_cue, 0, -np.inf).astype(np.float32)
        upper_bounds = np.where(is_predictive, np.inf, 0).astype(np.float32)
        upper_bounds[1:, np.unique(feature_idx[0][feature_idx[0] < len(features)])] = (
            -_MIN_PRIOR
        )
        for _ in range(n_steps):
            gradients = crf._gradients(graph, feature_idx, one_hot_labels, messages)
            for param, grad_sq_sum, gradient in zip(
                parameters, grad_sq_sums, gradients
            ):
                grad_sq_sum += gradient**2
                param += _STEP * gradient / np.sqrt(grad_sq_sum)
                shrinkage = _STEP * l1 / np.sqrt(grad_sq_sum)
                param -= param.clip(-shrinkage, shrinkage)
            crf.potentials[:] = _potentials_to_penalties(crf.potentials)
            np.clip(parameters[0], lower_bounds, upper_bounds, out=parameters[0])
        return crf

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label (row) at each node (column)."""
        messages = self._no_messages(graph)
        return _softmax(
            self._propagate(graph, self._rows(graph), messages, _MAX_SWEEPS)
        )

    def _rows(self, graph: Graph) -> np.ndarray:
        idx, is_known = arrays.search_sorted(self.features, graph.features)
        return np.where(is_known, idx, len(self.features))

    def _no_messages(self, graph: Graph) -> list[np.ndarray]:
        """Return zero-initialised forward and backward log messages for each edge type."""
        return [
            np.zeros((2, len(self.weights), len(sources)), np.float32)
            for sources, _ in graph.edges
        ]

    def _propagate(
        self,
        graph: Graph,
        feature_idx: np.ndarray,
        messages: list[np.ndarray],
        n_sweeps: int,
    ) -> np.ndarray:
        """Update ``messages`` in place and return the nodes' log beliefs.

        A node resends only if an incoming message has changed, so converged documents need no
        further updates, and each document's result is independent of the others in the graph.
        """
        beliefs = sum(self.weights.take(template, axis=1) for template in feature_idx)
        beliefs[~graph.allowed] = _DISALLOWED_LOGIT
        for (sources, targets), (forward, backward) in zip(graph.edges, messages):
            _accumulate_messages(beliefs, targets, forward)
            _accumulate_messages(beliefs, sources, backward)
        last_changed_sweep = np.zeros(feature_idx.shape[1], np.int8)
        for sweep in range(1, n_sweeps + 1):
            for endpoints, edge_messages, factor in zip(
                graph.edges, messages, np.exp(self.potentials)
            ):
                for direction, transition in enumerate((factor.T, factor)):
                    active = np.flatnonzero(
                        last_changed_sweep[endpoints[direction]] >= sweep - 1
                    )
                    senders = endpoints[direction][active]
                    receivers = endpoints[1 - direction][active]
                    updated = np.log(
                        transition
                        @ _softmax(
                            beliefs[:, senders]
                            - edge_messages[1 - direction][:, active]
                        )
                    )
                    updated -= updated.max(axis=0)
                    delta = updated - edge_messages[direction][:, active]
                    edge_messages[direction][:, active] = updated
                    _accumulate_messages(beliefs, receivers, delta)
                    last_changed_sweep[
                        receivers[np.abs(delta).max(axis=0) > _CONVERGENCE_TOLERANCE]
                    ] = sweep
            if sweep not in last_changed_sweep:
                break
        return beliefs

    def _gradients(
        self,
        graph: Graph,
        feature_idx: np.ndarray,
        one_hot_labels: np.ndarray,
        messages: list[np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected counts. Messages are warm-started, so two sweeps suffice."""
        beliefs = self._propagate(graph, feature_idx, messages, n_sweeps=2)
        weight_grads = self._by_feature(feature_idx, one_hot_labels - _softmax(beliefs))
        weight_grads[0] = 0
        potential_grads = []
        edge_types = zip(graph.edges, messages, np.exp(self.potentials))
        for (sources, targets), (forward, backward), factor in edge_types:
            source_probs = _softmax(beliefs[:, sources] - backward)
            target_probs = _softmax(beliefs[:, targets] - forward)
            normalisers = (factor.T @ source_probs * target_probs).sum(axis=0)
            expected = factor * (source_probs / normalisers @ target_probs.T)
            potential_grads.append(
                one_hot_labels[:, sources] @ one_hot_labels[:, targets].T - expected
            )
        return weight_grads, np.array(potential_grads)

    def _by_feature(
        self, feature_idx: np.ndarray, node_values: np.ndarray
    ) -> np.ndarray:
        """Sum ``node_values`` per label and known feature, over the nodes with that feature."""
        n_bins = len(self.features) + 1
        sums = [
            np.bincount(feature_idx.ravel(), np.tile(values, len(feature_idx)), n_bins)
            for values in node_values
        ]
        return np.array(sums)[:, :-1]


def _accumulate_messages(
    beliefs: np.ndarray, nodes: np.ndarray, messages: np.ndarray
) -> None:
    """Add each message to its node's beliefs in place. A node may receive several messages."""
    for label_beliefs, label_messages in zip(beliefs, messages):
        np.add.at(label_beliefs, nodes, label_messages)


def _potentials_to_penalties(potentials: np.ndarray) -> np.ndarray:
    """Constrain potentials to penalise only label changes, at least as much as going via label 0.

    Penalties are symmetric, so that a node without evidence sends no message.
    """
    penalties = (
        (potentials + potentials.mT).clip(max=0) / 2 * (1 - np.eye(potentials.shape[1]))
    )
    return np.minimum(penalties, penalties[:, :, :1] + penalties[:, :1, :]) * (
        1 - np.eye(penalties.shape[1])
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits = np.ascontiguousarray(logits)
    exp_logits = np.exp(np.maximum(logits - logits.max(axis=0), -30))
    return exp_logits / exp_logits.sum(axis=0)
