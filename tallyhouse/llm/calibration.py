"""Turning classifier margins into probabilities."""

from __future__ import annotations

import numpy as np


def platt(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn margins into probabilities, by Newton's method."""
    up, down = weights[labels == 1].sum(), weights[labels == 0].sum()
    target = np.where(labels == 1, (up + 1) / (up + 2), 1 / (down + 2))
    x = np.stack([margins, np.ones_like(margins)], axis=1)
    fit = np.array([1.0, 0.0])
    loss = np.inf
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        hessian = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (weights * (p - target)) + 1e-3 * fit)
        fit = fit - step / max(1.0, float(np.abs(step).max()))
        before, loss = loss, float(np.abs(step).max())
        if loss < 1e-6 or loss > 1e3 * before:
            break
    return float(fit[0]), float(fit[1])
