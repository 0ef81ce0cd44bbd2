"""Bounds on inner products, computed from vector norms and angles to reference directions.

Two vectors at angles ``a`` and ``b`` to a reference direction have cosine similarity

    cos a cos b + sin a sin b cos r,

where ``r`` is the angle between their residuals orthogonal to that direction. If ``r`` is unknown,
this is the triangle inequality: the cosine lies between ``cos(a + b)`` and ``cos(a - b)``.
The directions are orthogonal, so the next one bounds ``cos r`` in the same way, and each additional
direction tightens the bounds.
"""

from __future__ import annotations

import numpy as np

# Angles in [0, pi] are quantised to 65,536 levels.
ANGLE_TYPE = np.dtype("<u2")
_QUANTISATION_STEP = np.pi / np.iinfo(ANGLE_TYPE).max


def reference_directions(sample: np.ndarray, coverage: float) -> np.ndarray:
    """Return the top principal directions of the normalised sample as orthonormal rows.

    Keeps the fewest directions that explain a ``coverage`` fraction of the squared cosines.
    """
    norms = np.linalg.norm(sample, axis=1, keepdims=True)
    unit_vectors = sample / np.maximum(norms, np.finfo(float).tiny)
    eigenvalues, directions = (
        factor.T[::-1] for factor in np.linalg.eigh(unit_vectors.T @ unit_vectors)
    )
    return directions[
        : np.searchsorted(np.cumsum(eigenvalues), coverage * eigenvalues.sum()) + 1
    ]


def encode_angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Encode each vector as one quantised angle per reference direction.

    Each angle is measured on the residual left after projecting out the preceding directions.
    """
    projections = vectors @ directions.T
    final_residual_norms = np.linalg.norm(vectors - projections @ directions, axis=1)
    squares = np.c_[projections, final_residual_norms][:, :0:-1] ** 2
    residual_norms = np.sqrt(np.cumsum(squares, axis=1))[:, ::-1]
    return np.rint(np.arctan2(residual_norms, projections) / _QUANTISATION_STEP).astype(
        ANGLE_TYPE
    )


def decode_angles(angles: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Decode angles into each vector's projections, residual norm and rounding margin."""
    n_directions = angles.shape[1]
    residual_norms = np.cumprod(
        np.c_[norms, np.sin(angles * _QUANTISATION_STEP)], axis=1
    )
    # Quantisation rotates a vector by at most sqrt(n_directions) half steps. Single precision adds
    # one rounding error per summed term, and one more when the bound is compared with a score.
    margin = (
        np.sqrt(n_directions) * _QUANTISATION_STEP
        + (n_directions + 16) * np.finfo(np.float32).eps
    )
    columns = (
        residual_norms[:, :-1] * np.cos(angles * _QUANTISATION_STEP),
        residual_norms[:, -1],
        norms * np.sqrt(margin),
    )
    return np.column_stack(columns).astype(np.float32)


def score_bounds(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise lower and upper inner-product bounds for two ``decode_angles`` outputs."""
    estimate = left[:, :-2] @ right[:, :-2].T
    max_error = left[:, -2:] @ right[:, -2:].T
    return estimate - max_error, estimate + max_error
