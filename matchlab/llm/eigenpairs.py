"""The largest eigenpairs of a symmetric matrix that is only known by its products.

Jacobi-Davidson keeps a small search space. Rayleigh-Ritz on it gives the
current eigenpairs, and each one's correction equation, projected against the
pairs already at hand, is solved roughly by a few MINRES steps whose solution
widens the space. All pairs advance side by side, so one product with a few
columns serves every one of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

INNER_STEPS = 6
# Pairs sought beyond those asked for: they keep a close runner-up from taking the place of a wanted pair.
SPARE = 4
MOST_OUTER = 60
PRECISION = 64 * np.finfo(float).eps


def orthonormal(columns: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the orthonormal ``against``."""
    lengths = np.linalg.norm(columns, axis=0)
    rest = (columns - against @ (against.T @ columns)) / np.where(lengths > 0, lengths, 1)
    left, sizes, _ = np.linalg.svd(rest, full_matrices=False)
    new = left[:, sizes > 1e-8]
    return np.linalg.qr(new - against @ (against.T @ new))[0]


def minres(product: Callable[[np.ndarray], np.ndarray], found: np.ndarray, shifts: np.ndarray, right_sides: np.ndarray,
           steps: int = INNER_STEPS) -> np.ndarray:
    """Per column, the ``steps``-step MINRES solution of the correction equation.

    The matrix is (1 - QQ')(A - shift)(1 - QQ') with Q = ``found``. The Krylov
    vectors of each column are kept and made orthogonal, and the least residual
    over them is a small least-squares problem.
    """
    size, count = right_sides.shape
    steps = min(steps, size - found.shape[1])
    basis = np.zeros((steps + 1, size, count))
    small = np.zeros((count, steps + 1, steps))
    lengths = np.linalg.norm(right_sides, axis=0)
    basis[0] = right_sides / np.where(lengths > 0, lengths, 1)
    for i in range(steps):
        step = product(basis[i]) - basis[i] * shifts
        step -= found @ (found.T @ step)
        for _ in range(2):
            overlap = np.einsum("isc,sc->ic", basis[:i + 1], step)
            small[:, :i + 1, i] += overlap.T
            step -= np.einsum("isc,ic->sc", basis[:i + 1], overlap)
        norms = np.linalg.norm(step, axis=0)
        alive = norms > 1e-12 * np.abs(small[:, :, i]).max(axis=1)
        small[:, i + 1, i] = np.where(alive, norms, 0)
        basis[i + 1] = np.where(alive, step / np.where(norms > 0, norms, 1), 0)
    out = np.zeros_like(right_sides)
    for c in range(count):
        target = np.zeros(steps + 1)
        target[0] = lengths[c]
        out[:, c] = basis[:steps, :, c].T @ np.linalg.lstsq(small[c], target, rcond=1e-12)[0]
    return out


def largest_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix with the columns of an array. A pair is
    locked once its residual is at the level of double rounding, and the search
    ends when all wanted pairs are locked. With equal eigenvalues any orthonormal
    vectors of their common space are returned.
    """
    wanted = min(wanted, size)
    sought = min(wanted + SPARE, size)
    most = max(6 * sought, 24)
    basis = orthonormal(np.random.default_rng(7).standard_normal((size, min(2 * sought, size))), np.zeros((size, 0)))
    image = product(basis)
    for _ in range(MOST_OUTER):
        inside = basis.T @ image
        values, mixture = np.linalg.eigh((inside + inside.T) / 2)
        values, mixture = values[::-1], mixture[:, ::-1]
        pairs, pair_images = basis @ mixture[:, :sought], image @ mixture[:, :sought]
        residuals = pair_images - pairs * values[:sought]
        errors = np.linalg.norm(residuals, axis=0)
        locked = errors <= PRECISION * max(abs(values[0]), np.finfo(float).tiny)
        if locked[:wanted].all() or basis.shape[1] == size:
            return values[:wanted], pairs[:, :wanted]
        if basis.shape[1] + sought > most:
            keep = mixture[:, :2 * sought]
            basis, image = basis @ keep, image @ keep
        left = np.flatnonzero(~locked)
        corrections = minres(product, pairs, values[left], -residuals[:, left])
        new = orthonormal(corrections, basis)
        if not new.shape[1]:
            new = orthonormal(np.random.default_rng(basis.shape[1]).standard_normal((size, 1)), basis)
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise ArithmeticError(f"no convergence after {MOST_OUTER} steps; residuals {errors[:wanted]}")
