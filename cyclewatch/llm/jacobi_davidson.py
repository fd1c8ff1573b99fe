"""The largest eigenvalues of a symmetric matrix that is only known by its products.

Jacobi-Davidson: a small search space gives the best approximations it holds
(Rayleigh-Ritz), and grows by the solutions of correction equations projected
away from them. Each product may be a pass over a large table, so all wanted pairs
are corrected together and share their products.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Steps of the inner solver, and the share of the residual at which it stops earlier.
INNER_STEPS, INNER_SHARE = 8, 0.02
#: Search directions kept for each wanted pair: at most, and after a restart.
WIDEST, RESTARTED = 12, 3
PATIENCE = 4

Product = Callable[[np.ndarray], np.ndarray]


def _away_from(basis: np.ndarray, columns: np.ndarray) -> np.ndarray:
    for _ in range(2):  # once more, for what rounding left
        columns = columns - basis @ (basis.T @ columns)
    return columns


def minres(product: Product, right: np.ndarray, steps: int, share: float) -> np.ndarray:
    """Solve ``product(x) = right`` roughly, each column by itself but all in the same products."""
    def safe(x: np.ndarray) -> np.ndarray:
        return np.where(x > tiny, x, 1)

    size = np.linalg.norm(right, axis=0)
    tiny = np.finfo(float).tiny ** 0.5
    x, before, along, along_before = (np.zeros_like(right) for _ in range(4))
    v, beta, left = right / safe(size), np.zeros_like(size), size.copy()
    cos = cos_before = np.ones_like(size)
    sin = sin_before = np.zeros_like(size)
    for _ in range(steps):
        new = product(v)
        alpha = (v * new).sum(axis=0)
        new = new - alpha * v - beta * before
        beta_next = np.linalg.norm(new, axis=0)
        delta = cos * alpha - cos_before * sin * beta
        length = np.hypot(delta, beta_next)
        direction = (v - sin_before * beta * along_before
                     - (sin * alpha + cos_before * cos * beta) * along) / safe(length)
        cos_before, sin_before = cos, sin
        cos, sin = delta / safe(length), beta_next / safe(length)
        x += np.where(length > tiny, cos * left, 0) * direction
        left = -sin * left
        along_before, along, before, v, beta = along, direction, v, new / safe(beta_next), beta_next
        if (np.abs(left) <= share * size).all():
            break
    return x


def largest_eigenpairs(product: Product, size: int, count: int, seed: int = 0
                       ) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies a symmetric ``size`` x ``size`` matrix with a block of columns. A pair
    is locked once its residual is down to the rounding errors of the products: a few units in the
    last place, or no longer falling while the search space holds nothing new.
    """
    count = min(count, size)
    random = np.random.default_rng(seed)
    space = np.linalg.qr(random.normal(size=(size, count)))[0]
    image = product(space)
    locked, values = np.zeros((size, 0)), []
    best, waited = np.inf, 0
    while len(values) < count:
        small = space.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        wanted = count - len(values)
        residual = image[:, :wanted] - space[:, :wanted] * ritz[:wanted]
        norms = np.linalg.norm(residual, axis=0)
        accuracy = 4 * np.sqrt(size) * np.finfo(float).eps * max([ritz[0], *values, 0.0])
        whole = space.shape[1] + len(values) == size
        waited, best = (waited + 1, best) if norms[0] > best / 2 else (0, norms[0])
        done = 0
        while done < len(norms) and (norms[done] <= accuracy or whole or (
                done == 0 and waited >= PATIENCE and norms[0] <= 1e3 * accuracy)):
            done += 1
        if done:
            locked = np.hstack([locked, space[:, :done]])
            values += ritz[:done].tolist()
            space, image, best, waited = space[:, done:], image[:, done:], np.inf, 0
            ritz, residual, wanted = ritz[done:], residual[:, done:], wanted - done
            if not wanted:
                break
        if space.shape[1] > WIDEST * count:
            space, image = space[:, :RESTARTED * count], image[:, :RESTARTED * count]
        near = np.hstack([locked, space[:, :wanted]])
        shift = ritz[:wanted]

        def corrected(x: np.ndarray) -> np.ndarray:
            return _away_from(near, product(x) - x * shift)

        new = minres(corrected, -_away_from(near, residual), INNER_STEPS, INNER_SHARE)
        known = np.hstack([locked, space])
        new = _away_from(known, new / np.maximum(np.linalg.norm(new, axis=0), 1e-300))
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-8][:, :size - known.shape[1]]
        if not new.shape[1]:
            new = random.normal(size=(size, min(wanted, size - known.shape[1])))
        new = np.linalg.qr(_away_from(known, new))[0]
        new = np.linalg.qr(_away_from(known, new))[0]
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])
    return np.array(values), locked
