"""Batched training of exact soft-margin RBF SVMs for ensemble members with a few dozen rows each."""

import numpy as np

from tallyfold.learning.rbf import RbfClassifier

_TOLERANCE = 1e-5
_MIN_CURVATURE = 1e-12
_MAX_STEPS = 100_000


def fit_small_svms(
    features: np.ndarray, y: np.ndarray, gammas: np.ndarray, cost: float
) -> list[RbfClassifier]:
    """Fit one classifier per ensemble member from `features` (members x rows x features) and `y`.

    A member whose rows all belong to one class gets a constant classifier for that class.
    """
    gram = features @ features.transpose(0, 2, 1)
    sq_norms = np.einsum("mii->mi", gram)
    sq_distances = np.maximum(sq_norms[:, :, None] + sq_norms[:, None, :] - 2 * gram, 0)
    coefs, biases = _solve_duals(
        np.exp(-gammas[:, None, None] * sq_distances), y.astype(float), cost
    )
    return [
        (
            RbfClassifier(
                gamma, bias, member_coefs[member_coefs != 0], rows[member_coefs != 0]
            )
            if member_coefs.any()
            else RbfClassifier.constant(labels[0], gamma)
        )
        for gamma, bias, member_coefs, rows, labels in zip(
            gammas, biases, coefs, features, y
        )
    ]


def _solve_duals(
    kernels: np.ndarray, y: np.ndarray, cost: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the duals by sequential minimal optimisation, updating the highest-gain coefficient pair at each step."""
    lower = np.minimum(cost * y, 0)
    upper = np.maximum(cost * y, 0)
    coefs = np.zeros_like(y)
    gradients = y.copy()
    biases = np.zeros(len(y))
    members = np.flatnonzero(np.ptp(y, axis=1) > 0)
    for _ in range(_MAX_STEPS):
        up_gradients = np.where(
            coefs[members] < upper[members], gradients[members], -np.inf
        )
        down_gradients = np.where(
            coefs[members] > lower[members], gradients[members], np.inf
        )
        max_gradient = up_gradients.max(axis=1)
        min_gradient = down_gradients.min(axis=1)
        biases[members] = (max_gradient + min_gradient) / 2
        unconverged = max_gradient - min_gradient > _TOLERANCE
        if not unconverged.any():
            break
        members = members[unconverged]
        i = up_gradients[unconverged].argmax(axis=1)
        violations = np.maximum(
            max_gradient[unconverged, None] - down_gradients[unconverged], 0
        )
        candidate_steps = violations / np.maximum(
            2 - 2 * kernels[members, i], _MIN_CURVATURE
        )
        j = (violations * candidate_steps).argmax(axis=1)
        max_step = np.minimum(
            upper[members, i] - coefs[members, i], coefs[members, j] - lower[members, j]
        )
        step = np.minimum(candidate_steps[np.arange(len(members)), j], max_step)
        coefs[members, i] += step
        coefs[members, j] -= step
        gradients[members] -= step[:, None] * (
            kernels[members, i] - kernels[members, j]
        )
    return coefs, biases
