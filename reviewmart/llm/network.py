"""A small two-layer classifier in NumPy, fitted on a bounded sample and applied inside tasks."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_TEMPERATURES = np.geomspace(0.25, 16, 49)
# Adam's decay rates for the mean and the square of the gradient (Kingma and Ba, 2015).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


@dataclass(frozen=True)
class Network:
    """Standardised inputs, one layer of rectified units, and a softmax with a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """One unnormalised log-probability per row and class."""
        hidden = np.maximum(
            (inputs - self.centre) / self.scale @ self.hidden_weights
            + self.hidden_bias,
            0,
        )
        return (hidden @ self.output_weights + self.output_bias) / self.temperature

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """One probability per row and class."""
        return np.exp(_log_softmax(self.logits(inputs)))

    def calibrated(self, inputs: np.ndarray, targets: np.ndarray) -> Network:
        """This network at the temperature under which held-out rows are likeliest (Guo et al., 2017)."""
        if not len(inputs):
            return self
        logits = self.logits(inputs) * self.temperature
        best = max(
            _TEMPERATURES,
            key=lambda heat: (targets * _log_softmax(logits / heat)).sum(),
        )
        return replace(self, temperature=float(best))


def fit_network(
    inputs: np.ndarray,
    targets: np.ndarray,
    hidden_units: int,
    steps: int = 2_000,
    batch_size: int = 128,
    learning_rate: float = 0.01,
    weight_decay: float = 1e-4,
) -> Network:
    """Minimise the cross-entropy to ``targets``, a distribution over the classes for each row.

    The learning rate falls to zero over the ``steps``. The same rows always give the same network.
    """
    random = np.random.default_rng(0)
    centre = inputs.mean(axis=0)
    scale = inputs.std(axis=0) + 1e-3
    standard = ((inputs - centre) / scale).astype(np.float32)
    targets = targets.astype(np.float32)
    weights = []
    for fan_in, fan_out in (
        (inputs.shape[1], hidden_units),
        (hidden_units, targets.shape[1]),
    ):
        weights += [random.standard_normal((fan_in, fan_out), np.float32) / fan_in**0.5]
        weights += [np.zeros(fan_out, np.float32)]
    first, first_bias, second, second_bias = weights
    means, squares = ([np.zeros_like(weight) for weight in weights] for _ in range(2))

    for step in range(1, steps + 1):
        rows = random.integers(len(inputs), size=batch_size)
        hidden = np.maximum(standard[rows] @ first + first_bias, 0)
        error = (
            np.exp(_log_softmax(hidden @ second + second_bias)) - targets[rows]
        ) / batch_size
        hidden_error = (error @ second.T) * (hidden > 0)
        gradients = (
            standard[rows].T @ hidden_error + weight_decay * first,
            hidden_error.sum(axis=0),
            hidden.T @ error + weight_decay * second,
            error.sum(axis=0),
        )
        rate = (
            learning_rate
            * (1 - step / steps)
            * (1 - _SQUARE_DECAY**step) ** 0.5
            / (1 - _MEAN_DECAY**step)
        )
        for weight, gradient, mean, square in zip(weights, gradients, means, squares):
            mean += (1 - _MEAN_DECAY) * (gradient - mean)
            square += (1 - _SQUARE_DECAY) * (gradient**2 - square)
            weight -= rate * mean / (np.sqrt(square) + 1e-6)
    return Network(centre, scale, *(weight.astype(np.float64) for weight in weights))


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
