"""Fit small in-memory models to bounded tables of examples or counts."""

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    steps: int = 60,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. `objective` returns the loss and gradient."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history = deque(maxlen=8)
    for _ in range(steps):
        step = -_lbfgs_direction(gradient, history)
        for _ in range(30):
            next_loss, next_gradient = objective(params + step)
            if next_loss <= loss + 1e-4 * (step @ gradient):
                break
            step /= 2
        if loss - next_loss <= 1e-7 * abs(loss):
            break
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    return params


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression weighted by `counts`; targets may be fractional."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = counts @ (np.logaddexp(0, logits) - targets * logits)
        gradient = features.T @ (counts * (sigmoid(logits) - targets))
        return loss + penalty / 2 * (weights @ weights), gradient + penalty * weights

    return minimize(objective, np.zeros(features.shape[1]), steps=300)


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)
        ) * step
    return direction
