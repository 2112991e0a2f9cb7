"""Newton solvers for the linear SVM and logistic calibration used in toxicity scoring."""

from __future__ import annotations

import numpy as np

NEWTON_STEPS = 25
LOGISTIC_RIDGE = 0.01


def fit_squared_hinge(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Fit an L2-loss SVM in the primal (Chapelle, 2007). Labels are +1 or -1, and rows labelled 0 are ignored."""
    weights = np.zeros(features.shape[1], features.dtype)
    support_mask = None
    for _ in range(NEWTON_STEPS):
        previous_mask = support_mask
        support_mask = (labels != 0) & (labels * (features @ weights) < 1)
        if np.array_equal(previous_mask, support_mask):
            break
        support_vectors = features[support_mask]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights)) / (
            2 * cost
        )
        weights = np.linalg.solve(
            hessian, labels[support_mask].astype(features.dtype) @ support_vectors
        ).astype(features.dtype)
    return weights


def fit_logistic(features: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit Platt scaling: logistic regression on smoothed 0/1 targets, with more smoothing for smaller classes."""
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probabilities = sigmoid(features @ weights)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + LOGISTIC_RIDGE * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, features.T @ (targets - probabilities) - LOGISTIC_RIDGE * weights
        )
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(values / 2)) / 2
