"""Logistic regression for low-dimensional training sets that fit in memory."""

from __future__ import annotations

import numpy as np

_NUM_ITERATIONS = 200


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Minimise the weighted mean log loss plus `penalty` / 2 times the squared L2 distance from `prior`.

    Each iteration minimises the Jaakkola-Jordan quadratic upper bound. Unlike Newton's method, this can't
    overshoot when the classes are separable.
    """
    weighted_features = features.T * (sample_weights / sample_weights.sum())
    rhs = weighted_features @ (targets - 0.5) + penalty * prior
    coefficients = prior
    for _ in range(_NUM_ITERATIONS):
        margins = np.maximum(np.abs(features @ coefficients), 1e-6)
        curvature = (
            weighted_features * (np.tanh(margins / 2) / (2 * margins))
        ) @ features
        coefficients = np.linalg.solve(curvature + penalty * np.eye(len(prior)), rhs)
    return coefficients
