"""Compute the singular values and right singular vectors of a small square matrix via bidiagonalisation.

The Gram matrix is never formed, since the small singular values would lose half their significant digits.
Values are computed with dqds (Fernando and Parlett, 1994), and vectors with twisted factorisations (Dhillon and
Parlett, 2004). Throughout, ``q`` and ``e`` are the squared diagonal and superdiagonal entries.
"""

import math
from typing import NamedTuple

import numpy as np

EPSILON = float(np.finfo(float).eps)

# Relative shift offset, large enough that values equal up to rounding are about equidistant from the shift.
_CLUSTER_OFFSET = 256 * EPSILON
_CLUSTER_STEPS = 3


class Bidiagonal(NamedTuple):
    """An upper bidiagonal B with ``matrix @ rotation = U @ B``, for an orthogonal U that is not stored."""

    diagonal: np.ndarray
    above: np.ndarray
    rotation: np.ndarray


def bidiagonalise(matrix: np.ndarray) -> Bidiagonal:
    """Reduce a square matrix to upper bidiagonal form with alternating left and right Householder reflections."""
    work = np.array(matrix, float)
    rotation = np.eye(len(matrix))
    for step in range(len(work) - 1):
        reflector = _householder_vector(work[step:, step])
        work[step:, step:] -= np.outer(2 * reflector, reflector @ work[step:, step:])
        reflector = _householder_vector(work[step, step + 1 :])
        for submatrix in (work[step:, step + 1 :], rotation[:, step + 1 :]):
            submatrix -= np.outer(submatrix @ reflector, 2 * reflector)
    return Bidiagonal(np.diag(work), np.diag(work, 1), rotation)


def compute_singular_values(
    diagonal: np.ndarray, superdiagonal: np.ndarray
) -> np.ndarray:
    """Return all singular values in descending order, each to high relative accuracy."""
    squared_values = []
    blocks = [((diagonal**2).tolist(), (superdiagonal**2).tolist(), 0.0)]
    while blocks:
        q, e, total_shift = blocks.pop()
        if not e:
            squared_values.append(total_shift + q[0])
        elif (split := _find_deflation_index(q, e, total_shift)) is not None:
            blocks += [
                (q[: split + 1], e[:split], total_shift),
                (q[split + 1 :], e[split + 1 :], total_shift),
            ]
        else:
            bound = _laguerre_lower_bound(q, e)
            for shift in (bound * (1 - 4 * len(q) * EPSILON), bound / 2, 0.0):
                if transformed := _dqds(q, e, shift):
                    blocks.append((*transformed, total_shift + shift))
                    break
    return np.sqrt(sorted(squared_values, reverse=True))


def compute_right_singular_vectors(
    diagonal: np.ndarray, superdiagonal: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return orthonormal right singular vectors, as columns, for the given positive singular ``values``.

    Repeated values would all yield the same vector, so repeats use inverse iteration with a twisted
    factorisation, starting from a seeded random vector and reorthogonalising against the previous vectors.
    """
    basis = np.zeros((len(values), len(diagonal)))
    rng = np.random.default_rng(0)

    def orthogonalise(vector: np.ndarray) -> np.ndarray:
        vector = vector / np.linalg.norm(vector)
        for _ in range(2):
            vector -= (basis @ vector) @ basis
        return vector

    for i, value in enumerate(values.tolist()):
        vector = orthogonalise(
            _TwistedFactorization(diagonal, superdiagonal, value**2).null_vector()
        )
        if np.linalg.norm(vector) < 0.5:
            perturbed = _TwistedFactorization(
                diagonal, superdiagonal, value**2 * (1 + _CLUSTER_OFFSET)
            )
            vector = rng.normal(size=len(diagonal))
            for _ in range(_CLUSTER_STEPS):
                vector = orthogonalise(perturbed.solve(vector))
        basis[i] = vector / np.linalg.norm(vector)
    return basis.T


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit Householder vector that zeroes ``vector[1:]``, or zeros if no reflection is needed."""
    if not vector[1:].any():
        return np.zeros_like(vector)
    normal = vector / np.abs(vector).max()
    normal[0] += math.copysign(np.linalg.norm(normal), normal[0])
    return normal / np.linalg.norm(normal)


def _find_deflation_index(
    q: list[float], e: list[float], total_shift: float
) -> int | None:
    """Return the index of an entry of ``e`` that is negligible at working precision, or None."""
    if e[-1] <= EPSILON**2 * (total_shift + q[-1]):
        return len(e) - 1
    return e.index(min(e)) if min(e) <= EPSILON**2 * total_shift else None


def _laguerre_lower_bound(q: list[float], e: list[float]) -> float:
    """Compute Laguerre's lower bound on the smallest squared singular value from the traces of two inverse powers."""
    if 0.0 in q:
        return 0.0
    first_order = second_order = trace = trace_of_square = 0.0
    for pivot, prev_e in zip(q, [0.0, *e], strict=True):
        carry = prev_e / pivot * (second_order + first_order * first_order)
        first_order = (1 + prev_e * first_order) / pivot
        second_order = first_order * first_order + carry
        trace = trace + first_order
        trace_of_square = trace_of_square + second_order
    discriminant = (len(q) - 1) * (len(q) * trace_of_square - trace * trace)
    return (
        len(q) / (trace + math.sqrt(max(0.0, discriminant)))
        if math.isfinite(discriminant)
        else 0.0
    )


def _dqds(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float]] | None:
    """Reduce all squared singular values by ``shift`` with one dqds transform. Return None if any would go negative."""
    new_q, new_e, d = [], [], q[0] - shift
    for e_i, next_q in zip(e, q[1:], strict=True):
        if d < 0:
            return None
        new_q.append(d + e_i)
        new_e.append(next_q * (e_i / new_q[-1]))
        d = next_q * (d / new_q[-1]) - shift
    return ([*new_q, d], new_e) if d >= 0 else None


class _TwistedFactorization:
    """Twisted factorisation of ``B.T @ B - shift``, with the twist index chosen to minimise its pivot's magnitude."""

    def __init__(self, diagonal: np.ndarray, superdiagonal: np.ndarray, shift: float):
        q = (diagonal**2).tolist()
        e = (superdiagonal**2).tolist()
        tiny = EPSILON**2 * shift
        stationary = [-shift]
        progressive = [q[-1] - shift]
        top_pivots = []
        bottom_pivots = []
        for q_i, e_i in zip(q[:-1], e, strict=True):
            top_pivots.append(q_i + stationary[-1] or tiny)
            stationary.append(e_i * stationary[-1] / top_pivots[-1] - shift)
        for q_i, e_i in zip(q[-2::-1], e[::-1], strict=True):
            bottom_pivots.append(e_i + progressive[-1] or tiny)
            progressive.append(q_i * progressive[-1] / bottom_pivots[-1] - shift)
        bottom_pivots.reverse()
        twist_pivots = np.add(stationary, progressive[::-1]) + shift
        self._twist = twist = int(np.argmin(np.abs(twist_pivots)))
        self._pivots = np.array(
            [*top_pivots[:twist], twist_pivots[twist] or tiny, *bottom_pivots[twist:]]
        )
        off_diag = diagonal[:-1] * superdiagonal
        # Elimination steps as (source row, target row, multiplier), moving from both ends towards the twist index.
        self._steps = [
            (row, row + 1, off_diag[row] / top_pivots[row]) for row in range(twist)
        ]
        self._steps += [
            (row + 1, row, off_diag[row] / bottom_pivots[row])
            for row in reversed(range(twist, len(e)))
        ]

    def null_vector(self) -> np.ndarray:
        """Return an approximate null vector, whose residual is zero except at the twist index."""
        return (
            self.solve(np.arange(len(self._pivots)) == self._twist)
            * self._pivots[self._twist]
        )

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the factored system for the right-hand side ``rhs``."""
        vector = rhs.astype(float)
        for outer, inner, multiplier in self._steps:
            vector[inner] -= multiplier * vector[outer]
        vector /= self._pivots
        for outer, inner, multiplier in reversed(self._steps):
            vector[outer] -= multiplier * vector[inner]
        return vector
