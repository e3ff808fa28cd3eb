"""Bounded sampling of training data and linear algebra helpers for fitting models to it."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lit, pmod, row_number, xxhash64

_ROWS_PER_SALT = 5


def sample_per_group(df: DataFrame, group_col: str, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows per value of ``group_col`` by row hash.

    Each group is salted and a few rows are taken per salt, so a large group never lands in a
    single task. Spark also applies the per-salt limit before the shuffle.
    """
    row_hash = xxhash64(*df.columns)
    rows_per_salt = min(max_rows, _ROWS_PER_SALT)
    salted_window = Window.partitionBy(
        group_col, pmod(row_hash, lit(max_rows // rows_per_salt))
    ).orderBy(row_hash)
    ranked = df.withColumn("_turn", row_number().over(salted_window))
    return ranked.filter(f"_turn <= {rows_per_salt}").drop("_turn")


class SparseRows(NamedTuple):
    """A sparse binary matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, features: pa.Array | pa.ChunkedArray, num_columns: int) -> "SparseRows":
        """Build the matrix from a list of nonzero column indices per row."""
        rows = np.repeat(
            np.arange(len(features)), pc.list_value_length(features).to_numpy()
        )
        return cls(
            rows, pc.list_flatten(features).to_numpy(), (len(features), num_columns)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], self.shape[1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int = 300,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. ``objective`` returns the loss and gradient."""
    x, (loss, grad) = x0, objective(x0)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        step = _lbfgs_direction(grad, history)
        for _ in range(40):
            next_loss, next_grad = objective(x + step)
            if next_loss <= loss + 1e-4 * (grad @ step):
                break
            step = step / 2
        if not loss - next_loss > 1e-9 * abs(loss):
            break
        if step @ (next_grad - grad) > 0:
            history = [*history[-9:], (step, next_grad - grad)]
        x, loss, grad = x + step, next_loss, next_grad
    return x


def _lbfgs_direction(
    grad: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction by two-loop recursion over past steps and gradient differences."""
    if not history:
        return -grad / max(1.0, np.abs(grad).max(initial=0))
    direction, alphas = -grad, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction = direction + step * (
            alphas.pop() - grad_diff @ direction / (step @ grad_diff)
        )
    return direction
