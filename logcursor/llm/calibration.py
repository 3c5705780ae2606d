"""Turning a classifier's raw outputs into probabilities."""

from __future__ import annotations

import numpy as np


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(raw: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift for which sigmoid(slope * raw + shift) fits the labels best.

    Labels are drawn slightly towards the middle, which keeps the fit finite
    when raw outputs separate them. The slope is never negative.
    """
    if not len(raw) or label.min() == label.max():
        return 1.0, 0.0
    ones, zeros = label.sum(), len(label) - label.sum()
    goal = np.where(label > 0, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    x = np.column_stack([raw, np.ones(len(raw))])
    fit = np.array([1.0, 0.0])
    for _ in range(100):
        p = sigmoid(x @ fit)
        slope = x.T @ (p - goal) + 1e-6 * fit
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-6 * np.eye(2), slope)
        fit = fit - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return (float(fit[0]), float(fit[1])) if fit[0] > 0 else (1.0, 0.0)


def fit_temperature(logits: np.ndarray, label: np.ndarray) -> float:
    """The temperature that, dividing the logits of each class, gives the labels most probability."""
    best, least = 1.0, np.inf
    rows = np.arange(len(label))
    for temperature in np.exp(np.linspace(-3, 3, 121)) if len(label) else ():
        z = logits / temperature
        z = z - z.max(1, keepdims=True)
        loss = float(np.mean(np.log(np.exp(z).sum(1)) - z[rows, label]))
        if loss < least:
            best, least = float(temperature), loss
    return best
