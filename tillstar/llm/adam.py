"""The Adam optimizer (Kingma and Ba, 2015) for models trained with NumPy."""

from __future__ import annotations

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8
# Added to every gradient, so that the moment estimates of unused weights never decay into slow subnormal numbers.
_FLOOR = 1e-15


class Adam:
    """Adam optimizer that updates the named arrays in `weights` in place."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        # Moments are stored as decaying sums. Their scaling and bias correction are folded into the learning rate.
        mean_scale = (1 - _MEAN_DECAY) / (1 - _MEAN_DECAY**self._steps)
        rms_scale = ((1 - _SQUARE_DECAY) / (1 - _SQUARE_DECAY**self._steps)) ** 0.5
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            buffer = gradient + _FLOOR
            first_moment *= _MEAN_DECAY
            first_moment += buffer
            second_moment *= _SQUARE_DECAY
            second_moment += np.square(buffer, out=buffer)
            np.sqrt(second_moment, out=buffer)
            buffer += _EPSILON / rms_scale
            np.divide(first_moment, buffer, out=buffer)
            buffer *= learning_rate * mean_scale / rms_scale
            self._weights[name] -= buffer
