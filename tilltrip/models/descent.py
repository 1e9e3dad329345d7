"""L-BFGS optimizer that updates model weights between passes over the data."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 20
_SUFFICIENT_DECREASE = 1e-4
_CONVERGENCE_WINDOW = 5


class LbfgsOptimizer:
    """L-BFGS with a backtracking line search and a diagonal initial inverse Hessian ``scale``.

    Starts at zero, and keeps ``point`` and its curvature history to warm-start similar objectives.
    """

    def __init__(self, scale: np.ndarray) -> None:
        self.point = np.zeros_like(scale)
        self._scale = scale
        self._history: deque[tuple[np.ndarray, np.ndarray]] = deque(
            maxlen=_HISTORY_SIZE
        )

    def minimise(self, objective: Objective, max_calls: int, tolerance: float) -> int:
        """Iterate until relative improvement falls below ``tolerance``; return the call count."""
        loss, gradient = objective(self.point)
        recent_losses = deque([np.inf], _CONVERGENCE_WINDOW)
        step = self._newton_step(gradient)
        num_calls = 1
        while (
            num_calls < max_calls
            and recent_losses[0] - loss > _CONVERGENCE_WINDOW * tolerance * loss
        ):
            expected_change = np.sum(gradient * step)
            if loss + expected_change >= loss:
                break
            new_loss, new_gradient = objective(self.point + step)
            num_calls += 1
            if new_loss > loss + _SUFFICIENT_DECREASE * expected_change:
                step = step / 4
                continue
            if np.sum(step * (new_gradient - gradient)) > 0:
                self._history.append((step, new_gradient - gradient))
            recent_losses.append(loss)
            self.point, loss, gradient = self.point + step, new_loss, new_gradient
            step = self._newton_step(gradient)
        return num_calls

    def _newton_step(self, gradient: np.ndarray) -> np.ndarray:
        """Compute the search direction by two-loop recursion over past steps and gradient deltas."""
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(self._history):
            alphas.append(np.sum(step * direction) / np.sum(step * grad_delta))
            direction -= alphas[-1] * grad_delta
        direction *= self._scale
        if self._history:
            step, grad_delta = self._history[-1]
            direction *= np.sum(step * grad_delta) / np.sum(self._scale * grad_delta**2)
        for step, grad_delta in self._history:
            direction += (
                alphas.pop()
                - np.sum(grad_delta * direction) / np.sum(step * grad_delta)
            ) * step
        return direction
