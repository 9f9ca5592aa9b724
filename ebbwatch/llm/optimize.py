"""Smooth convex loss minimization for small models fitted on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-10


def minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int = 80,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. ``loss`` returns its value and gradient."""
    x, (value, gradient) = x0, loss(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        direction = -_apply_inverse_hessian(gradient, history)
        step_size = 1.0
        while True:
            new_value, new_gradient = loss(x + step_size * direction)
            if new_value <= value + _SUFFICIENT_DECREASE * step_size * (
                gradient @ direction
            ):
                break
            step_size /= 2
            if step_size < _MIN_STEP_SIZE:
                return x
        delta_x = step_size * direction
        delta_grad = new_gradient - gradient
        if delta_x @ delta_grad > 0:
            history.append((delta_x, delta_grad))
        improvement = value - new_value
        x = x + delta_x
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * max(1.0, value):
            break
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ result / (delta_x @ delta_grad))
        result -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    result *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for delta_x, delta_grad in history:
        result += (
            alphas.pop() - delta_grad @ result / (delta_x @ delta_grad)
        ) * delta_x
    return result
