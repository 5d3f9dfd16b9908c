"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters. ``l2`` regularizes leaf values, and ``n_bins`` is the number of quantile bins per feature."""

    n_trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    n_bins: int = 64
    l2: float = 2.0
    min_leaf_rows: int = 2


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes to the right child if its value for the node's feature exceeds the node's threshold. All leaves have
    the same depth, so traversal is vectorized across samples and trees. Unsplit nodes have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.bias + self.leaves[trees, nodes - n_splits].sum(axis=1))


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit ``labels`` in [0, 1] by Newton boosting on logistic loss. With no samples, the model always predicts 0.5."""
    n_splits = 2**settings.depth - 1
    model = BoostedTrees(
        bias=float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
        features=np.zeros((settings.n_trees, n_splits), np.intp),
        thresholds=np.full((settings.n_trees, n_splits), np.inf),
        leaves=np.zeros((settings.n_trees, n_splits + 1)),
    )
    if not len(samples):
        return model
    edges = np.array([_bin_edges(column, settings.n_bins) for column in samples.T])
    bins = np.array(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, samples.T)
        ]
    )
    margins = np.full(len(samples), model.bias)
    sample_indices = np.arange(len(samples))
    for tree in range(settings.n_trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(samples), np.intp)
        for n_nodes in 2 ** np.arange(settings.depth):
            features, split_bins = _best_splits(
                bins, nodes, n_nodes, gradients, hessians, settings
            )
            model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                bins[features[nodes], sample_indices] > split_bins[nodes]
            )
        grad_sums, hess_sums = (
            np.bincount(nodes, values, n_splits + 1) for values in (gradients, hessians)
        )
        model.leaves[tree] = (
            -settings.learning_rate * grad_sums / (hess_sums + settings.l2)
        )
        margins += model.leaves[tree, nodes]
    return model


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges, each midway between a quantile and the next distinct value. The last edge is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (
        quantiles + distinct[np.searchsorted(distinct, quantiles, side="right")]
    ) / 2


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a tree level."""
    n_bins = settings.n_bins
    hist_indices = bins + nodes * n_bins

    def sum_by_child(weights: np.ndarray | None) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(indices, weights, n_nodes * n_bins)
                for indices in hist_indices
            ]
        )
        left_sums = (
            histograms.reshape(-1, n_nodes, n_bins).swapaxes(0, 1).cumsum(axis=2)
        )
        return np.array([left_sums, left_sums[:, :, -1:] - left_sums])

    grad_sums, hess_sums, counts = map(sum_by_child, (gradients, hessians, None))
    scores = (grad_sums**2 / (hess_sums + settings.l2)).sum(axis=0)
    gains = np.where(
        counts.min(axis=0) >= settings.min_leaf_rows, scores - scores[:, :, -1:], 0
    ).reshape(n_nodes, -1)
    return np.divmod(
        np.where(gains.max(axis=1) > 1e-9, gains.argmax(axis=1), n_bins - 1), n_bins
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
