"""Sparse linear models, fitted on a bounded sample and applied inside tasks."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgerdock.llm.arrays import lengths_to_offsets

SPARSE_ROW = "struct<columns: array<int>, values: array<float>>"

# From each row's margin: its loss, and the first and second derivative of that.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_MAX_NEWTON_STEPS = 30
_MAX_SOLVER_STEPS = 40
_GRADIENT_REDUCTION = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """A matrix as the columns and values of its entries, row after row."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def counting(
        cls, portions: Iterable[tuple[np.ndarray, np.ndarray]], height: int, width: int
    ):
        """How often each pair of a row and a column occurs in some portions of such pairs."""
        cell = np.min_scalar_type(-height * width - 1)
        numbered = ((rows * width + columns).astype(cell) for rows, columns in portions)
        tallies = [np.unique(cells, return_counts=True) for cells in numbered]
        cells, counts = map(np.concatenate, zip(*tallies))
        if len(tallies) > 1:
            cells, places = np.unique(cells, return_inverse=True)
            counts = np.bincount(places, counts)
        offsets = np.searchsorted(cells, np.arange(height + 1) * width)
        return cls(offsets, cells % max(width, 1), counts, width)

    @classmethod
    def from_arrow(cls, rows: pa.ChunkedArray, width: int):
        columns, values = rows.combine_chunks().flatten()
        offsets = lengths_to_offsets(columns.value_lengths().to_numpy())
        return cls(
            offsets, columns.flatten().to_numpy(), values.flatten().to_numpy(), width
        )

    def to_arrow(self) -> pa.StructArray:
        parts = self.columns.astype(np.int32), self.values.astype(np.float32)
        lists = [pa.ListArray.from_arrays(self.offsets, part) for part in parts]
        return pa.StructArray.from_arrays(lists, ["columns", "values"])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_entry(self, per_row: np.ndarray) -> np.ndarray:
        return np.repeat(per_row, np.diff(self.offsets))

    def row_sums(self, per_entry: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self))
        filled = np.diff(self.offsets) > 0
        sums[filled] = np.add.reduceat(
            per_entry, self.offsets[:-1][filled], dtype=float
        )
        return sums

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self.row_sums(self.values * weights.take(self.columns))

    def transposed_times(self, per_row: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * self.per_entry(per_row), self.width
        )

    def where(self, keep: np.ndarray):
        kept = self.per_entry(keep)
        offsets = lengths_to_offsets(np.diff(self.offsets)[keep])
        return SparseRows(offsets, self.columns[kept], self.values[kept], self.width)

    def with_values(self, values: np.ndarray):
        return SparseRows(self.offsets, self.columns, values, self.width)

    def beside(self, dense: np.ndarray):
        """With the columns of a dense matrix added on the right."""
        added = dense.shape[1]
        places = np.repeat(self.offsets[1:], added)
        columns = np.tile(self.width + np.arange(added), len(self))
        return SparseRows(
            self.offsets + added * np.arange(len(self) + 1),
            np.insert(self.columns.astype(np.int32), places, columns),
            np.insert(self.values, places, dense.ravel()),
            self.width + added,
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    wrong = sigmoid(-margins)
    return np.logaddexp(0, -margins), -wrong, wrong * (1 - wrong)


def squared_hinge_loss(
    margins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The loss of a support vector machine."""
    shortfall = np.maximum(1 - margins, 0)
    return shortfall**2, -2 * shortfall, 2.0 * (shortfall > 0)


def fit_linear(
    rows: SparseRows, positive: np.ndarray, loss: Loss, cost: float
) -> np.ndarray:
    """The weights that minimise half their squared norm plus ``cost`` times the summed loss.

    Both classes weigh the same in total. The method is Newton's, with conjugate gradients.
    """
    signs = np.where(positive, 1.0, -1.0)
    costs = (
        cost * len(rows) / (2 * np.where(positive, positive.sum(), (~positive).sum()))
    )
    weights, margins = np.zeros(rows.width), np.zeros(len(rows))
    enough = None
    for _ in range(_MAX_NEWTON_STEPS):
        _, slope, curvature = loss(margins)
        curved = curvature > 0
        active = rows.where(curved)
        gradient = weights + active.transposed_times((costs * signs * slope)[curved])
        enough = enough or _GRADIENT_REDUCTION**2 * _dot(gradient, gradient)
        if _dot(gradient, gradient) <= enough:
            break
        step = _newton_step(active, (costs * curvature)[curved], gradient)
        moved = signs * rows.times(step)
        tries = [
            (weights + size * step, margins + size * moved)
            for size in 0.7 ** np.arange(20)
        ]
        objectives = [_dot(w, w) / 2 + _dot(costs, loss(m)[0]) for w, m in tries]
        weights, margins = tries[np.argmin(objectives)]
    return weights


def _newton_step(
    rows: SparseRows, curvature: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    step = np.zeros(rows.width)
    residual = -gradient
    direction = -gradient
    error = first_error = _dot(residual, residual)
    for _ in range(_MAX_SOLVER_STEPS):
        curved = direction + rows.transposed_times(curvature * rows.times(direction))
        size = error / _dot(direction, curved)
        step = step + size * direction
        residual = residual - size * curved
        error, last_error = _dot(residual, residual), error
        if error <= first_error / 100:
            break
        direction = residual + error / last_error * direction
    return step


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """A plain sum, whose result does not depend on how many threads the machine has."""
    return float((a * b).sum())
