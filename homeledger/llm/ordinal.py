"""Ordinal regression with a cumulative-link model (McCullagh, 1980) and an L1-regularised solver.

All levels share one score: the probability of a level above the k-th is ``sigmoid(score - t[k])``
for ascending thresholds ``t``.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MAX_LINE_SEARCH_STEPS = 20


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return, for each score and threshold, the probability of a level above that threshold."""
    return np.exp(_log_sigmoid(scores[:, None] - thresholds))


def loss_and_gradients(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``levels`` and its score and threshold gradients."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    upper = bounds[levels + 1] - scores
    lower = bounds[levels] - scores
    # Compute sigmoid(upper) - sigmoid(lower) as a product to avoid catastrophic cancellation.
    gap_factor = -np.expm1(lower - upper)
    loss = -(_log_sigmoid(upper) + _log_sigmoid(-lower) + np.log(gap_factor)).sum()
    grad_upper = -np.exp(_log_sigmoid(-upper)) - (1 - gap_factor) / gap_factor
    grad_lower = np.exp(_log_sigmoid(lower)) + (1 - gap_factor) / gap_factor
    grad_bounds = np.bincount(levels + 1, grad_upper, len(bounds))
    grad_bounds += np.bincount(levels, grad_lower, len(bounds))
    return float(loss), -(grad_upper + grad_lower), grad_bounds[1:-1]


def minimize(
    objective: Objective,
    x0: np.ndarray,
    penalties: np.ndarray,
    scales: np.ndarray,
    max_steps: int,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Minimise ``objective(x) + penalties @ abs(x)`` with OWL-QN (Andrew and Gao, 2007).

    OWL-QN is orthant-wise L-BFGS. ``scales`` estimates the diagonal of the inverse Hessian. The
    objective may be infinite where ``x`` is infeasible. Converges when the relative decrease in
    loss from a full step is at most ``tolerance``.
    """
    x, history = x0, deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(x)
    loss += penalties @ np.abs(x)
    for _ in range(max_steps):
        gradient_at_zero = np.sign(gradient) * np.maximum(
            np.abs(gradient) - penalties, 0
        )
        pseudo_gradient = np.where(
            x == 0, gradient_at_zero, gradient + penalties * np.sign(x)
        )
        direction = -_apply_inverse_hessian(pseudo_gradient, history, scales)
        direction[(x == 0) & (penalties > 0) & (direction * pseudo_gradient >= 0)] = 0
        orthant = np.where(x == 0, -np.sign(pseudo_gradient), np.sign(x))
        for n_backtracks in range(_MAX_LINE_SEARCH_STEPS):
            new_x = x + direction / 2**n_backtracks
            new_x[(penalties > 0) & (np.sign(new_x) != orthant)] = 0
            new_loss, new_gradient = objective(new_x)
            new_loss += penalties @ np.abs(new_x)
            if new_loss <= loss + _SUFFICIENT_DECREASE * min(
                pseudo_gradient @ (new_x - x), 0
            ):
                break
        else:
            return x
        if loss - new_loss <= tolerance * loss and not n_backtracks:
            return new_x
        step = new_x - x
        grad_diff = (new_gradient - gradient) * (new_x != x)
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        x, loss, gradient = new_x, new_loss, new_gradient
    return x


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque, scales: np.ndarray
) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    vector = vector * scales
    if history:
        step, grad_diff = history[-1]
        vector *= step @ grad_diff / (grad_diff @ (scales * grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        vector += (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector


def _log_sigmoid(x: np.ndarray) -> np.ndarray:
    return -np.logaddexp(0, -x)
