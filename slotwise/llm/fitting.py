"""Shared training utilities for the small numpy models."""

from collections.abc import Callable, Sequence

import numpy as np

_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def minimise_with_adam(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update the parameters in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / steps)
            * (1 - _SCALE_MEMORY**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, compute_gradients(), first_moments, second_moments
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
