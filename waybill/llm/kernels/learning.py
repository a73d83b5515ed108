"""Activation functions and the optimizer shared by the lightweight models."""

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis, keepdims=True))
    weights /= weights.sum(axis, keepdims=True)
    return weights


class Adam:
    """The Adam optimizer (Kingma and Ba). Updates parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float):
        self._rate = rate
        self._steps = 0
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray], lr_scale: float = 1.0) -> None:
        """Apply one update, scaling the learning rate by ``lr_scale``."""
        self._steps += 1
        rate = (
            lr_scale
            * self._rate
            * (1 - 0.999**self._steps) ** 0.5
            / (1 - 0.9**self._steps)
        )
        for (param, mean, mean_square), gradient in zip(
            self._states, gradients, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient * gradient - mean_square)
            param -= rate * mean / (np.sqrt(mean_square) + 1e-8)
