"""Newton's method for smooth, low-dimensional objectives where each evaluation is a Spark pass.

A pass costs about the same for one point as for hundreds, so each pass evaluates several step
sizes for every start, along with the finite-difference points for their gradients and Hessians.
"""

from collections.abc import Callable
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np

from shopstrata.errors import DataError

_FINITE_DIFFERENCE_STEP = 1e-3
_STEP_LIMITS = (2.0, 0.6, 0.15, 0.02)


class _QuadraticApproximation(NamedTuple):
    at: np.ndarray
    value: float
    slope: np.ndarray
    curvature: np.ndarray

    def steps(self) -> list[np.ndarray]:
        """Return the next Newton iterate for each step limit, ascending even near a saddle point."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.curvature)
        newton_step = self.slope @ eigenvectors / np.maximum(np.abs(eigenvalues), 1e-9)
        return [
            self.at + eigenvectors @ newton_step.clip(-limit, limit)
            for limit in _STEP_LIMITS
        ]


def maximize(
    objective: Callable[[np.ndarray], np.ndarray],
    initial_points: np.ndarray,
    tolerance: float = 1e-7,
    max_passes: int = 300,
) -> np.ndarray:
    """Maximize the objective from each initial point and return the best point found.

    Args:
        objective: Returns the objective value for each row of a matrix of points.
        tolerance: A run converges once no step improves the objective by more than this.

    Raises:
        DataError: If any run has not converged after ``max_passes``.
    """
    active, converged = _estimate_derivatives(objective, initial_points), []
    for _ in range(max_passes):
        candidates = iter(
            _estimate_derivatives(
                objective,
                np.array([point for approx in active for point in approx.steps()]),
            )
        )
        updates = [
            (approx, _select_best([next(candidates) for _ in _STEP_LIMITS]))
            for approx in active
        ]
        converged += [old for old, new in updates if new.value <= old.value + tolerance]
        active = [new for old, new in updates if new.value > old.value + tolerance]
        if not active:
            return _select_best(converged).at
    raise DataError(f"the fit has not settled after {max_passes} passes")


def _select_best(
    approximations: list[_QuadraticApproximation],
) -> _QuadraticApproximation:
    return max(approximations, key=lambda approx: approx.value)


def _estimate_derivatives(
    objective: Callable[[np.ndarray], np.ndarray], points: np.ndarray
) -> list[_QuadraticApproximation]:
    """Estimate the gradient and Hessian at every point with a single ``objective`` call.

    Uses central differences along the sum of each pair of basis vectors.
    """
    n_dims = points.shape[1]
    i, j = np.array(list(combinations_with_replacement(range(n_dims), 2))).T
    offsets = _FINITE_DIFFERENCE_STEP * (np.eye(n_dims)[i] + np.eye(n_dims)[j])
    stencil_points = points[:, None] + np.vstack([np.zeros(n_dims), offsets, -offsets])
    values = objective(stencil_points.reshape(-1, n_dims)).reshape(len(points), -1)

    approximations, is_diagonal = [], i == j
    for point, stencil_values in zip(points, values, strict=True):
        forward, backward = stencil_values[1:].reshape(2, -1)
        second_derivatives = (
            forward + backward - 2 * stencil_values[0]
        ) / _FINITE_DIFFERENCE_STEP**2
        diagonal = second_derivatives[is_diagonal] / 4
        hessian = np.empty((n_dims, n_dims))
        hessian[i, j] = hessian[j, i] = (
            second_derivatives - diagonal[i] - diagonal[j]
        ) / 2
        approximations.append(
            _QuadraticApproximation(
                point,
                stencil_values[0],
                (forward - backward)[is_diagonal] / (4 * _FINITE_DIFFERENCE_STEP),
                hessian,
            )
        )
    return approximations
