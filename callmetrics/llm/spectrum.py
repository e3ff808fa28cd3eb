"""Compute the leading eigenpairs of a covariance matrix by spectrum slicing.

If V - sI = LDLᵀ, then D has as many positive entries as V has eigenvalues above s (Sylvester's law
of inertia). Bisection on that count isolates each eigenvalue, Rayleigh quotient iteration converges
to it cubically, and two more counts verify its index in the spectrum. See Parlett, "The Symmetric
Eigenvalue Problem" (1998), chapters 3 and 4.
"""

import numpy as np

# Eigenvalues below this fraction of the matrix norm are too close to rounding error to divide by
# safely.
EIGENVALUE_TOLERANCE = 1e-11

_EPSILON = np.finfo(np.float64).eps
_MIN_PIVOT = 1e-150

# Each iteration also bisects the bracket, so far fewer are needed even without cubic convergence.
_MAX_ITERATIONS = 200


class InertiaCounter:
    """Counts the eigenvalues of a symmetric matrix above a given shift.

    The matrix is tridiagonalized once with Householder reflections. This preserves its eigenvalues
    and makes each factorization linear in the matrix size and stable without pivoting.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        submatrix = matrix.copy()
        self._diagonal = []
        self._squares = [0.0]
        while len(submatrix):
            self._diagonal.append(float(submatrix[0, 0]))
            column = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            self._squares.append(float(column @ column))
            if self._squares[-1] > _MIN_PIVOT:
                column[0] += np.copysign(np.linalg.norm(column), column[0])
                reflector = column / np.linalg.norm(column)
                update = 2 * (submatrix @ reflector)
                update -= (reflector @ update) * reflector
                submatrix -= np.column_stack([reflector, update]) @ np.vstack(
                    [update, reflector]
                )

    def above(self, shift: float) -> int:
        """Count the positive pivots in the LDLᵀ factorization of the shifted matrix."""
        count, pivot = 0, 1.0
        for diag, off_diag_squared in zip(self._diagonal, self._squares):
            pivot = diag - shift - off_diag_squared / pivot
            if abs(pivot) < _MIN_PIVOT:
                pivot = -_MIN_PIVOT
            count += pivot > 0
        return count


class _Bracket:
    """An interval containing the k-th largest eigenvalue, where k is ``number`` (1-based)."""

    def __init__(
        self, inertia: InertiaCounter, number: int, low: float, high: float
    ) -> None:
        self._inertia, self._number = inertia, number
        self.low, self.high = low, high
        self._above_low = inertia.above(low)
        self._above_high = inertia.above(high)

    @property
    def middle(self) -> float:
        return (self.low + self.high) / 2

    def halve(self) -> None:
        if (num_above := self._inertia.above(self.middle)) >= self._number:
            self.low, self._above_low = self.middle, num_above
        else:
            self.high, self._above_high = self.middle, num_above

    def isolate(self, tolerance: float) -> None:
        """Bisect until the bracket holds one eigenvalue or is no wider than ``tolerance``."""
        while (
            self._above_low - self._above_high > 1 and self.high - self.low > tolerance
        ):
            self.halve()

    def certifies(self, value: float, margin: float) -> bool:
        """Return whether the target eigenvalue lies within ``margin`` of ``value``."""
        count_above = self._inertia.above
        return count_above(value + margin) < self._number <= count_above(value - margin)


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenvalues in descending order, and their unit eigenvectors as columns.

    Negligible eigenvalues are omitted, so fewer than ``k`` may be returned. Repeated eigenvalues
    get orthogonal eigenvectors, and the largest-magnitude entry of each eigenvector is positive.
    """
    size = len(matrix)
    norm = np.abs(matrix).sum(1).max(initial=0)
    eigenvalues = []
    eigenvectors = np.zeros((size, 0))
    if norm:
        scaled = matrix / norm
        tolerance = 8 * size * _EPSILON
        inertia = InertiaCounter(scaled)
        for number in range(1, min(k, inertia.above(EIGENVALUE_TOLERANCE)) + 1):
            bracket = _Bracket(inertia, number, EIGENVALUE_TOLERANCE, 1 + tolerance)
            bracket.isolate(tolerance)
            value, vector = _rayleigh_quotient_iteration(
                scaled, bracket, eigenvectors, tolerance
            )
            eigenvalues.append(value * norm)
            eigenvectors = np.column_stack(
                [eigenvectors, vector * np.sign(vector[np.abs(vector).argmax()])]
            )
    return np.array(eigenvalues), eigenvectors


def _rayleigh_quotient_iteration(
    matrix: np.ndarray, bracket: _Bracket, prior_vectors: np.ndarray, tolerance: float
) -> tuple[float, np.ndarray]:
    """Run Rayleigh quotient iteration, orthogonalizing against ``prior_vectors``.

    A quotient outside the bracket is converging to a neighbouring eigenvalue, so the bracket's
    midpoint is used as the shift instead. One extra iteration after convergence refines the vector
    to full precision.
    """
    vector = np.random.default_rng(prior_vectors.shape[1]).standard_normal(len(matrix))
    shift, converged = bracket.middle, False
    for _ in range(_MAX_ITERATIONS):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            shift += _EPSILON
            continue
        for _ in range(2):
            vector -= prior_vectors @ (prior_vectors.T @ vector)
            vector /= np.linalg.norm(vector)
        product = matrix @ vector
        value = float(vector @ product)
        has_small_residual = np.linalg.norm(product - value * vector) <= tolerance
        was_converged = converged
        converged = has_small_residual and bracket.certifies(value, 2 * tolerance)
        if was_converged and converged:
            return value, vector
        bracket.halve()
        shift = (
            value if converged or bracket.low < value < bracket.high else bracket.middle
        )
    raise ArithmeticError(
        f"eigenvalue {prior_vectors.shape[1] + 1} could not be certified"
    )
