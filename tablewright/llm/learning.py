"""Numerical optimisation utilities shared by the text classifiers."""

from __future__ import annotations

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """In-place Adam optimiser (Kingma and Ba, 2015) with linear learning rate decay to zero."""

    def __init__(self, parameters: np.ndarray, rate: float | np.ndarray, n_steps: int):
        self.parameters = parameters
        self.rate = rate
        self.n_steps = n_steps
        self.mean = np.zeros_like(parameters)
        self.square = np.zeros_like(parameters)
        self.taken = 0

    def step(self, gradient: np.ndarray) -> None:
        learning_rate = self.rate * (1 - self.taken / self.n_steps)
        self.taken += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        scale = np.sqrt(self.square / (1 - 0.99**self.taken)) + 1e-12
        self.parameters -= learning_rate * self.mean / (1 - 0.9**self.taken) / scale
