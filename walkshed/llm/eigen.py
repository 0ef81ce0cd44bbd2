"""Symmetric eigendecomposition, computed in single precision and refined to double precision.

Based on Ogita and Aishima, "Iterative refinement for symmetric eigenvalue decomposition" (2018) and
part II on clustered eigenvalues (2019). Each iteration costs a few matrix multiplications and
converges roughly quadratically, but cannot separate eigenvalues closer than the current error.
Such a cluster is shifted to zero, which widens its relative gaps, and solved as a subproblem.
"""

from __future__ import annotations

import numpy as np

_EPSILON = np.finfo(np.float64).eps
# Two or three iterations are enough to reach double precision.
_MAX_ITERATIONS = 30


def rough_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the ascending eigenvalues and eigenvectors of a float32 matrix in single precision.

    ``np.linalg.eigh`` computes in double precision and then rounds, so its underlying routine is
    called directly. Falls back to ``eigh`` if that routine is unavailable or does not converge.
    """
    if solver := getattr(getattr(np.linalg, "_umath_linalg", None), "eigh_lo", None):
        with np.errstate(all="ignore"):
            values, vectors = solver(matrix, signature="f->ff")
        if np.isfinite(vectors).all():
            return values, vectors
    return np.linalg.eigh(matrix)


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the descending eigenvalues and unit eigenvectors (as columns) to double precision."""
    scale = np.abs(matrix).max(initial=0)
    if not np.isfinite(scale):
        raise ValueError("The matrix holds values that are not finite.")
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    matrix = (matrix / scale + matrix.T / scale) / 2
    approx_values, vectors = rough_eigenvectors(matrix.astype(np.float32))
    vectors = vectors.astype(np.float64)
    spectral_norm = float(np.abs(approx_values).max())
    tolerance = 8 * _EPSILON * np.sqrt(len(matrix))

    for _ in range(_MAX_ITERATIONS):
        ortho_error = np.eye(len(matrix)) - vectors.T @ vectors
        projected = vectors.T @ matrix @ vectors
        # Symmetrize, since small eigenvalue gaps would amplify asymmetric rounding errors.
        ortho_error = (ortho_error + ortho_error.T) / 2
        projected = (projected + projected.T) / 2
        values = np.diag(projected) / (1 - np.diag(ortho_error))
        residual = projected - np.diag(values)
        if (
            max(np.abs(ortho_error).max(), np.abs(residual).max() / spectral_norm)
            <= tolerance
        ):
            order = np.argsort(-values, kind="stable")
            return values[order] * scale, vectors[:, order]

        clusters = _cluster_eigenvalues(
            values,
            2
            * (np.linalg.norm(residual) + spectral_norm * np.linalg.norm(ortho_error)),
        )
        is_separated = clusters != clusters[:, None]
        gaps = np.where(is_separated, values - values[:, None], 1)
        vectors = vectors + vectors @ np.where(
            is_separated, (projected + values * ortho_error) / gaps, ortho_error / 2
        )
        for cluster in np.flatnonzero(np.bincount(clusters) > 1):
            in_cluster = clusters == cluster
            vectors[:, in_cluster] = _solve_subspace(
                matrix, vectors[:, in_cluster], values[in_cluster].mean()
            )
    raise ArithmeticError("The eigenvectors did not settle.")


def _cluster_eigenvalues(values: np.ndarray, error: float) -> np.ndarray:
    """Assign cluster ids, grouping eigenvalues whose gaps are not safely above ``error``."""
    order = np.argsort(values)
    clusters = np.zeros(len(values), int)
    spectral_norm = np.abs(values).max()
    # Zero-centred values have a gap above the upper bound, so a subproblem always splits its cluster.
    min_gap = np.clip(
        8 * error, np.sqrt(_EPSILON) * spectral_norm, spectral_norm / len(values) / 2
    )
    clusters[order[1:]] = np.cumsum(np.diff(values[order]) > min_gap)
    return clusters


def _solve_subspace(matrix: np.ndarray, basis: np.ndarray, shift: float) -> np.ndarray:
    """Compute the eigenvectors within one cluster's subspace."""
    projected = basis.T @ (matrix @ basis - shift * basis)
    projected -= np.trace(projected) / len(projected) * np.eye(len(projected))
    return basis @ refined_eigenvectors((projected + projected.T) / 2)[1]
