"""Small numpy models that the text classifiers share."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def logit(p: float) -> float:
    return float(np.log(p / (1 - p)))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method, the intercept last and unpenalised."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (p - y) + penalty * w
        bend = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def calibration(raw: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Slope and intercept that turn raw scores into log-odds; the slope is never negative."""
    if len(np.unique(y)) < 2:
        return np.array([0.0, logit((y.sum() + 1) / (len(y) + 2))])
    slope, intercept = logistic(raw[:, None], y, ridge=0.1)
    return np.array([slope, intercept]) if slope > 0 else np.array([0.0, logit(y.mean())])
