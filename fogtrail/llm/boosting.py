"""Gradient-boosted trees for binary classification, with isotonic calibration, on an in-memory feature matrix."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

N_BINS = 64


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for boosting with logistic loss. ``ridge`` is an L2 penalty that shrinks leaves with few rows."""

    n_trees: int = 40
    depth: int = 3
    learning_rate: float = 0.3
    ridge: float = 1.0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap order, one per array row. Samples go right if the feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def mean_of(cls, forests: Sequence[Forest]) -> Forest:
        parts = zip(
            *(
                (forest.features, forest.thresholds, forest.leaves / len(forests))
                for forest in forests
            )
        )
        return cls(*map(np.concatenate, parts))

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each sample."""
        n_trees, n_leaves = self.leaves.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return self.leaves[tree, node - (n_leaves - 1)].sum(axis=1)


@dataclass(frozen=True)
class CalibratedForest:
    forest: Forest
    margins: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        folds: np.ndarray,
        params: BoostingParams,
    ) -> CalibratedForest:
        """Fit one forest per fold, average the forests, and calibrate on their out-of-fold margins."""
        forests, oof_margins = [], np.zeros(len(labels))
        for fold in np.union1d(folds, [0]):
            forests.append(
                fit_forest(samples[folds != fold], labels[folds != fold], params)
            )
            oof_margins[folds == fold] = forests[-1].margins(samples[folds == fold])
        return cls(Forest.mean_of(forests), *fit_isotonic(oof_margins, labels))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return np.interp(self.forest.margins(samples), self.margins, self.rates)


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> Forest:
    """Fit a forest using Newton boosting on histograms of binned features."""
    bin_edges = np.stack([_compute_bin_edges(column) for column in samples.T])
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    n_internal = 2**params.depth - 1
    features = np.zeros((params.n_trees, n_internal), np.int64)
    thresholds = np.zeros((params.n_trees, n_internal))
    leaves = np.zeros((params.n_trees, n_internal + 1))
    margins = np.zeros(len(labels))
    for tree in range(params.n_trees):
        predicted = 1 / (1 + np.exp(-margins))
        residuals, hessians, node = (
            labels - predicted,
            predicted * (1 - predicted),
            np.zeros(len(labels), np.int64),
        )
        for n_nodes in 2 ** np.arange(params.depth):
            feature, split_bin = _find_best_splits(
                binned + node * N_BINS, n_nodes, residuals, hessians, params.ridge
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            features[tree, level], thresholds[tree, level] = (
                feature,
                bin_edges[feature, split_bin],
            )
            node = 2 * node + (
                binned[feature[node], np.arange(len(node))] > split_bin[node]
            )
        residual_sums, hessian_sums = (
            np.bincount(node, values, n_internal + 1)
            for values in (residuals, hessians)
        )
        leaves[tree] = (
            params.learning_rate * residual_sums / (hessian_sums + params.ridge)
        )
        margins += leaves[tree, node]
    return Forest(features, thresholds, leaves)


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression by pooling adjacent violators and return the knots. Empty input gives a constant 0."""
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for high, positives, count in zip(
        unique_scores, np.bincount(inverse, labels), counts
    ):
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((low, high, positives, count))
    knots = {
        score: positives / count
        for low, high, positives, count in pools
        for score in (low, high)
    } or {0.0: 0.0}
    return np.array(list(knots)), np.array(list(knots.values()))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, subsampled evenly and padded with infinity."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= N_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, N_BINS - 1).astype(int)
        ]
    return np.pad(midpoints, (0, N_BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    node_bins: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    ridge: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and bin with the highest gain for each node. The last bin means no split."""

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(row, values, n_nodes * N_BINS).reshape(n_nodes, N_BINS)
            for row in node_bins
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_residual = cumulative_histograms(residuals)
    left_hessian = cumulative_histograms(hessians)
    right_score = (left_residual[..., -1:] - left_residual) ** 2 / (
        left_hessian[..., -1:] - left_hessian + ridge
    )
    return np.divmod(
        (left_residual**2 / (left_hessian + ridge) + right_score)
        .reshape(n_nodes, -1)
        .argmax(axis=1),
        N_BINS,
    )
