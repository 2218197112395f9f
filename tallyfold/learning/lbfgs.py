"""Batched L-BFGS for many small convex problems that share each pass over the data."""

from collections import deque
from collections.abc import Callable

import numpy as np

# Takes the indices and parameters of the unconverged problems; returns their objective values and gradients.
Objective = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_HISTORY_SIZE = 20
_CONVERGENCE_STEPS = 3
_MIN_CURVATURE = 1e-30


def minimise_batch(
    objective: Objective,
    initial_params: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise one problem per row of `initial_params`. `preconditioner` estimates each inverse Hessian's diagonal.

    A rejected step halves the step size for the next pass, so no problem blocks on another's line search.
    A problem converges once the relative improvement stays within `tolerance` for several consecutive steps.
    Returns the parameters and whether each problem converged within `max_passes`.
    """
    params = initial_params.copy()
    values, gradients = objective(np.arange(len(params)), params)
    step_sizes = np.ones(len(params))
    stall_counts = np.zeros(len(params), dtype=int)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_passes - 1):
        directions = _apply_inverse_hessian(gradients, preconditioner, history)
        step_sizes[stall_counts >= _CONVERGENCE_STEPS] = 0
        active = np.flatnonzero(step_sizes)
        if not len(active):
            break
        steps = -step_sizes[:, None] * directions
        grad_deltas = np.zeros_like(params)
        trial_values, trial_gradients = objective(
            active, params[active] + steps[active]
        )
        grad_deltas[active] = trial_gradients - gradients[active]
        history.append(
            (steps, grad_deltas, _safe_reciprocal(np.vecdot(steps, grad_deltas)))
        )

        is_accepted = trial_values <= values[active]
        accepted = active[is_accepted]
        improvements = values[accepted] - trial_values[is_accepted]
        stall_counts[accepted] = np.where(
            improvements <= tolerance * values[accepted], stall_counts[accepted] + 1, 0
        )
        rejected = active[~is_accepted]
        stall_counts[rejected] += (
            -np.vecdot(gradients, steps)[rejected] <= tolerance * values[rejected]
        )
        params[accepted] += steps[accepted]
        values[accepted], gradients[accepted] = (
            trial_values[is_accepted],
            trial_gradients[is_accepted],
        )
        step_sizes[active] = np.where(is_accepted, 1, step_sizes[active] / 2)
    return params, stall_counts >= _CONVERGENCE_STEPS


def _apply_inverse_hessian(
    gradients: np.ndarray, preconditioner: np.ndarray, history: deque
) -> np.ndarray:
    """Multiply each gradient by its approximate inverse Hessian, using the two-loop recursion over `history`."""
    directions, alphas = gradients.copy(), []
    for steps, grad_deltas, rho in reversed(history):
        alphas.append(rho * np.vecdot(steps, directions))
        directions -= alphas[-1][:, None] * grad_deltas
    directions *= preconditioner
    if history:
        _, grad_deltas, rho = history[-1]
        scale = _safe_reciprocal(
            rho * np.vecdot(grad_deltas, preconditioner * grad_deltas)
        )
        directions *= np.where(scale > 0, scale, 1)[:, None]
    for (steps, grad_deltas, rho), alpha in zip(history, reversed(alphas)):
        directions += (alpha - rho * np.vecdot(grad_deltas, directions))[
            :, None
        ] * steps
    return directions


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(
        1, values, out=np.zeros_like(values), where=values > _MIN_CURVATURE
    )
