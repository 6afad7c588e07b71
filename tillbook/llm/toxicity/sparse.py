"""A sparse binary matrix. Only non-zero entries are stored, so row size is independent of the number of columns."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, ranges

ROWS_PER_CHUNK = 1024


def split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    """Split an array into consecutive chunks of at most `ROWS_PER_CHUNK` items."""
    return np.array_split(rows, len(rows) // ROWS_PER_CHUNK + 1)


@dataclass(frozen=True)
class SparseRows:
    """A binary CSR matrix: `columns` holds each row's sorted column indices, and `offsets` the row boundaries."""

    columns: np.ndarray
    offsets: np.ndarray
    width: int

    @classmethod
    def of(cls, matrix: np.ndarray) -> "SparseRows":
        return cls(
            np.nonzero(matrix)[1],
            lengths_to_offsets(np.count_nonzero(matrix, axis=1)),
            matrix.shape[1],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return SparseRows(
            self.columns[ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
            self.width,
        )

    def only(self, column_mask: np.ndarray) -> "SparseRows":
        """Select columns with a boolean mask and reindex them from zero."""
        positions = np.flatnonzero(column_mask[self.columns])
        column_ids = np.flatnonzero(column_mask).astype(np.int32)
        columns = np.searchsorted(column_ids, self.columns[positions]).astype(np.int32)
        return SparseRows(
            columns, np.searchsorted(positions, self.offsets), len(column_ids)
        )

    def row_sums(self, column_values: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a vector or matrix."""
        return _scatter_sum(self._owners, len(self), column_values, self.columns)

    def column_sums(self, row_values: np.ndarray) -> np.ndarray:
        """Multiply the transpose of this matrix by a vector or matrix."""
        if len(self) > ROWS_PER_CHUNK:
            return sum(
                self.take(chunk).column_sums(row_values[chunk])
                for chunk in split_into_chunks(np.arange(len(self)))
            )
        return _scatter_sum(self.columns, self.width, row_values, self._owners)


def _scatter_sum(
    targets: np.ndarray, size: int, values: np.ndarray, sources: np.ndarray
) -> np.ndarray:
    if values.ndim == 1:
        return np.bincount(targets, values[sources], size).astype(
            np.float64, copy=False
        )
    return (
        np.array([_scatter_sum(targets, size, col, sources) for col in values.T])
        .reshape(values.shape[1], size)
        .T
    )
