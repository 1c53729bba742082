"""Gradient descent for small models trained on a bounded sample."""

from collections.abc import Callable

import numpy as np

Parameters = dict[str, np.ndarray]


def optimize_with_adam(
    parameters: Parameters,
    gradient_fn: Callable[[], Parameters],
    steps: int,
    rate: float,
) -> None:
    """Update parameters in place with Adam, decaying the learning rate linearly to zero over the last half of the steps."""
    first_moments = {name: np.zeros_like(value) for name, value in parameters.items()}
    second_moments = {name: np.zeros_like(value) for name, value in parameters.items()}
    for step in range(1, steps + 1):
        step_size = (
            rate
            * min(1.0, 2 * (steps + 1 - step) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient * gradient - second_moments[name])
            parameters[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
