"""Gradient-based optimization for fitting small models to a bounded sample."""

from collections.abc import Callable

import numpy as np


def maximize_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    num_steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Maximize a function with Adam (Kingma and Ba, 2015), decaying the learning rate linearly toward zero."""
    weights = initial_weights.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights += learning_rate * (1 - step / (num_steps + 1)) * direction
    return weights
