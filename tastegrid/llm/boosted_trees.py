"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Split gains and leaf values use the second-order logistic loss of Chen and Guestrin (KDD 2016).
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for ensemble size, tree shape and regularisation."""

    n_trees: int = 60
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_weight: float = 0.2


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row; node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes to the right child if its value for the node's feature exceeds the threshold. A
    node that does not split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> "Forest":
        """Fit to a matrix of finite features. With no samples, the model always predicts 0.5."""
        base_margin = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        n_trees = params.n_trees if len(samples) else 0
        n_leaves = 2**params.depth
        features = np.zeros((n_trees, n_leaves - 1), np.intp)
        thresholds = np.zeros(features.shape)
        leaves = np.zeros((n_trees, n_leaves))
        if n_trees:
            bin_edges = np.array(
                [_quantile_bin_edges(column, params.n_bins) for column in samples.T]
            )
            bins = np.array(
                [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)]
            )
            margins = np.full(len(samples), base_margin)
            for tree_idx in range(n_trees):
                probs = sigmoid(margins)
                tree = _grow_tree(bins, probs - labels, probs * (1 - probs), params)
                features[tree_idx], split_bins, leaves[tree_idx], leaf_idx = tree
                thresholds[tree_idx] = bin_edges[features[tree_idx], split_bins]
                margins += leaves[tree_idx, leaf_idx]
        return cls(base_margin, features, thresholds, leaves)

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, traversing all trees together one level at a time."""
        n_trees, n_internal = self.features.shape
        tree_idx = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_idx, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_idx, nodes])
        return sigmoid(
            self.base + self.leaves[tree_idx, nodes - n_internal].sum(axis=1)
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _quantile_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, each midway between two values; the last is infinite."""
    unique_values = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (
        quantiles + unique_values[np.searchsorted(unique_values, quantiles) + 1]
    ) / 2


def _grow_tree(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree; return its split features, split bins, leaf values and each sample's leaf."""
    sample_idx = np.arange(bins.shape[1])
    nodes = np.zeros_like(sample_idx)
    features, split_bins = [], []
    for level in range(params.depth):
        flat_idx, shape = nodes * params.n_bins + bins, (2**level, params.n_bins)
        histograms = (
            _build_histograms(flat_idx, values, shape)
            for values in (gradients, hessians)
        )
        feature, split_bin = _find_best_splits(*histograms, params)
        nodes = 2 * nodes + (bins[feature[nodes], sample_idx] > split_bin[nodes])
        features.append(feature)
        split_bins.append(split_bin)
    grad_sums, hess_sums = (
        np.bincount(nodes, values, 2**params.depth) for values in (gradients, hessians)
    )
    leaves = -params.learning_rate * grad_sums / (hess_sums + params.l2)
    return np.concatenate(features), np.concatenate(split_bins), leaves, nodes


def _build_histograms(
    flat_idx: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Sum ``values`` by node, feature and bin."""
    sums = [
        np.bincount(indices, values, np.prod(shape)).reshape(shape)
        for indices in flat_idx
    ]
    return np.stack(sums, axis=1)


def _find_best_splits(
    grad_hist: np.ndarray, hess_hist: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and split bin with the highest gain for each node.

    The split bin is the last bin sent to the left child, or the final bin if no gain is positive.
    """
    left_grad = grad_hist.cumsum(axis=2)
    left_hess = hess_hist.cumsum(axis=2)
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    scores = left_grad**2 / (left_hess + params.l2) + right_grad**2 / (
        right_hess + params.l2
    )
    is_valid = np.minimum(left_hess, right_hess) >= params.min_leaf_weight
    gains = np.where(is_valid, scores - scores[..., -1:], 0).reshape(len(scores), -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.n_bins)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, params.n_bins - 1)
