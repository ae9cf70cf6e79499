"""Helpers for small recurrent networks written in numpy."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Adam:
    """Adaptive gradient steps on a dictionary of parameter arrays, in place."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, slopes: dict[str, np.ndarray]) -> None:
        self.steps += 1
        size = np.sqrt(sum(float((g**2).sum()) for g in slopes.values()))
        shrink = min(1.0, 5.0 / (size + 1e-9))
        for name, slope in slopes.items():
            slope = slope * shrink
            self.mean[name] += 0.1 * (slope - self.mean[name])
            self.square[name] += 0.01 * (slope**2 - self.square[name])
            mean = self.mean[name] / (1 - 0.9**self.steps)
            square = self.square[name] / (1 - 0.99**self.steps)
            self.parameters[name] -= self.rate * mean / (np.sqrt(square) + 1e-7)
