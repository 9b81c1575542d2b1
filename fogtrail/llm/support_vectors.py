"""Naive Bayes SVM (NBSVM; Wang and Manning, 2012), fitted by dual coordinate descent (Hsieh et al., 2008).

Each text is a set of binary features, scaled by their log-count ratios. The hinge-loss model thus uses naive Bayes
as a prior, and features that discriminate between the classes are regularised less.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Maximum calibration slope: one unit of margin changes the log-odds by at most this much.
MAX_SLOPE = 20.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Attributes:
        cost: Weight of the hinge loss relative to the L2 penalty (the SVM's C).
        smoothing: Additive smoothing applied to each count before computing the ratios.
        tolerance: Training stops when no example's margin violates its optimality condition by more than this.
        max_passes: Maximum number of passes over the examples.
        n_folds: Number of cross-validation folds used to get out-of-fold margins for calibration.
    """

    cost: float = 0.01
    smoothing: float = 1.0
    tolerance: float = 0.05
    max_passes: int = 200
    n_folds: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.cost, self.smoothing, self.tolerance, self.max_passes) <= 0
            or self.n_folds < 2
        ):
            raise ValueError(
                f"need positive settings and at least two folds, got {self}"
            )


def log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency in class 1 to that in class 0."""
    frequencies = counts + smoothing
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    return np.log(frequencies[1] / frequencies[0])


def fit_dual_coordinate_descent(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    ratios: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Return the feature weights, already scaled by their ratios, and the bias, which is regularised like a weight.

    Each step solves the dual exactly for one example. Examples that stay at a bound are skipped (shrinking) until
    the others converge, and then all are checked again.
    """
    squared_ratios = ratios**2
    signs = (2 * labels - 1).tolist()
    squared_norms = [float(squared_ratios[features].sum()) + 1 for features in examples]
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    active = range(len(examples))
    for _ in range(config.max_passes):
        max_violation, updated = 0.0, []
        for i in rng.permutation(active).tolist():
            features = examples[i]
            gradient = signs[i] * (float(weights.take(features).sum()) + bias) - 1
            dual = min(max(duals[i] - gradient / squared_norms[i], 0.0), config.cost)
            if dual != duals[i]:
                step, duals[i], max_violation = (
                    (dual - duals[i]) * signs[i],
                    dual,
                    max(max_violation, abs(gradient)),
                )
                weights[features] += step * squared_ratios.take(features)
                bias += step
                updated.append(i)
        if max_violation <= config.tolerance and len(active) == len(examples):
            break
        active = updated if max_violation > config.tolerance else range(len(examples))
    return weights, bias


def fit_calibrated(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    counts: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias calibrated to the log-odds of class 1. ``counts`` covers the examples and any other texts.

    Each held-out fold's counts are excluded from the ratios used to score it, or rare features would leak its labels.
    """
    fold_ids = np.empty(len(labels), np.int64)
    fold_ids[np.argsort(labels, kind="stable")] = (
        np.arange(len(labels)) % config.n_folds
    )
    margins = np.zeros(len(labels))
    for fold in range(min(config.n_folds, len(labels))):
        test_indices, train_indices, train_counts = (
            np.flatnonzero(fold_ids == fold),
            np.flatnonzero(fold_ids != fold),
            counts.copy(),
        )
        for i in test_indices:
            train_counts[labels[i], examples[i]] -= 1
        ratios = log_count_ratios(train_counts, config.smoothing)
        weights, bias = fit_dual_coordinate_descent(
            [examples[i] for i in train_indices], labels[train_indices], ratios, config
        )
        margins[test_indices] = [
            weights[examples[i]].sum() + bias for i in test_indices
        ]
    slope, intercept = fit_sigmoid(margins, labels)
    weights, bias = fit_dual_coordinate_descent(
        examples, labels, log_count_ratios(counts, config.smoothing), config
    )
    return slope * weights, slope * bias + intercept


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept by Newton's method with backtracking. The slope is never negative."""
    n_negative, n_positive = np.bincount(labels, minlength=2)
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = intercept_only = np.array(
        [0.0, np.log((n_positive + 1) / (n_negative + 1))]
    )

    def loss(candidate: np.ndarray) -> float:
        return float(
            (np.logaddexp(0, inputs @ candidate) - targets * (inputs @ candidate)).sum()
        )

    for _ in range(50):
        probabilities = sigmoid(inputs @ params)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (probabilities - targets))
        candidates, loss_threshold = (
            params - step / 2**n_halvings for n_halvings in range(30)
        ), loss(params) - 1e-10
        if (
            accepted := next(
                (
                    candidate
                    for candidate in candidates
                    if candidate[0] <= MAX_SLOPE and loss(candidate) < loss_threshold
                ),
                None,
            )
        ) is None:
            break
        params = accepted
    return tuple((params if params[0] > 0 else intercept_only).tolist())


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
