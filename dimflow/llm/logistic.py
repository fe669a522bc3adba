"""A small logistic regression that turns a few features into a probability."""

from __future__ import annotations

import numpy as np


def curve(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probabilities for rows of features; the last weight is the constant."""
    return 1.0 / (1.0 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def fit_curve(x: np.ndarray, y: np.ndarray, weigh: np.ndarray | None = None, ridge: float = 1e-2,
              steps: int = 50) -> np.ndarray:
    """Newton's method on the penalised likelihood.  No rows give all-zero weights (always 0.5)."""
    x1 = np.column_stack([x, np.ones(len(x))])
    weigh = np.ones(len(x)) if weigh is None else weigh
    w = np.zeros(x1.shape[1])
    for _ in range(steps if len(x) else 0):
        p = 1.0 / (1.0 + np.exp(-np.clip(x1 @ w, -30, 30)))
        slope = x1.T @ (weigh * (p - y)) + ridge * w
        bend = (x1 * (weigh * p * (1 - p))[:, None]).T @ x1 + ridge * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w
