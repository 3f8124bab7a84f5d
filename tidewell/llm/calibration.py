"""Turn raw scores into probabilities."""

from __future__ import annotations

import numpy as np


def fit_logistic(raw: np.ndarray, labels: np.ndarray, steps: int = 60) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits ``labels`` (0 or 1) best, slightly held back."""
    slope, offset = 1.0, 0.0
    for _ in range(steps):
        p = logistic(slope * raw + offset)
        spread = p * (1 - p) + 1e-6
        gradient = np.array([((p - labels) * raw).sum() + 1e-3 * slope, (p - labels).sum() + 1e-3 * offset])
        mixed = (spread * raw).sum()
        curve = np.array([[(spread * raw * raw).sum() + 1e-2, mixed], [mixed, spread.sum() + 1e-2]])
        step = np.clip(np.linalg.solve(curve, gradient), -1, 1)
        slope, offset = slope - step[0], offset - step[1]
    return float(slope), float(offset)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
