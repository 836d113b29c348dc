"""Small linear models, fitted on the driver from a bounded sample."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton steps."""
    x = np.c_[features, np.ones(len(features))]
    weights = np.zeros(x.shape[1])
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-9
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(len(ridge))
        step = np.linalg.solve(hessian, x.T @ (p - labels) + ridge @ weights)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_svm(features: np.ndarray, signs: np.ndarray, penalty: float = 1e-4, steps: int = 80) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, the intercept last; ``signs`` are 1 and -1.

    Both signs weigh the same however many rows they have. Accelerated gradient steps.
    """
    x = np.c_[features, np.ones(len(features), features.dtype)]
    signs = signs.astype(features.dtype)
    share = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum())).astype(x.dtype)
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    rate = 1 / (2 * (share * (x**2).sum(axis=1)).sum() + penalty)
    for k in range(steps):
        slack = np.maximum(0, 1 - signs * (x @ ahead))
        stepped = ahead - rate * (penalty * ahead - 2 * x.T @ (share * slack * signs))
        ahead = stepped + k / (k + 3) * (stepped - weights)
        weights = stepped
    return weights
