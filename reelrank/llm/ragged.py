"""Variable-length rows backed by one flat NumPy array, for vectorized processing of a batch of texts."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(
            values, np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)
        )

    @classmethod
    def of_ranges(cls, starts: np.ndarray | int, lengths: np.ndarray) -> "Ragged":
        """Build an array whose row ``i`` holds ``lengths[i]`` consecutive integers starting at ``starts[i]``."""
        bounds = np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)
        return cls(
            np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths), bounds
        )

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Ragged":
        """Build an array from the bytes of a string or binary column. Nulls become empty rows."""
        _, offsets, data = (
            non_null := column.cast(pa.large_binary()).fill_null(b"")
        ).buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(non_null) + 1, 8 * non_null.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array) -> "Ragged":
        """Build an array from a numeric list column. Nulls become empty rows."""
        return cls.of_lengths(
            column.flatten().to_numpy(), column.value_lengths().fill_null(0).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @cached_property
    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return Ragged.of_ranges(0, self.lengths).values

    @cached_property
    def firsts(self) -> np.ndarray:
        """The flat index of the first value of each non-empty row."""
        return self.bounds[:-1][self.lengths > 0]

    @cached_property
    def lasts(self) -> np.ndarray:
        """The flat index of the last value of each non-empty row."""
        return self.bounds[1:][self.lengths > 0] - 1

    def holding(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.bounds)

    def at(self, indices: np.ndarray) -> "Ragged":
        """Keep only the values at the given ascending flat indices, preserving all rows."""
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def rows(self, row_indices: np.ndarray) -> "Ragged":
        indices = Ragged.of_ranges(self.bounds[row_indices], self.lengths[row_indices])
        return indices.holding(self.values[indices.values])

    def cut(
        self, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "Ragged":
        """Slice each selected row from its start to its end offset, clipped to the row's length."""
        starts, ends = (
            offsets.clip(0, self.lengths[row_indices]) for offsets in (starts, ends)
        )
        indices = Ragged.of_ranges(self.bounds[row_indices] + starts, ends - starts)
        return indices.holding(self.values[indices.values])

    def run_starts(self) -> np.ndarray:
        """Return a boolean mask of the values that start a run of equal values within their row."""
        is_start = np.ones(len(self.values), bool)
        np.not_equal(self.values[1:], self.values[:-1], out=is_start[1:])
        is_start[self.firsts] = True
        return is_start

    def distinct(self) -> "Ragged":
        """Return the distinct values of each row in ascending order."""
        sorted_rows = self.holding(self.values.copy())
        for start, end in pairwise(self.bounds.tolist()):
            sorted_rows.values[start:end].sort()
        return sorted_rows.at(np.flatnonzero(sorted_rows.run_starts()))

    def sums(self) -> np.ndarray:
        totals = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        totals[self.lengths > 0] = np.add.reduceat(self.values, self.firsts)
        return totals

    def to_lists(self, items: pa.Array | None = None) -> pa.Array:
        """Convert to an Arrow list array, using ``items`` instead of the values if given."""
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), self.values if items is None else items
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def matrix_to_ragged(matrix: np.ndarray) -> Ragged:
    return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def chunk_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence into contiguous chunks of about ``target_size``. A chunk may exceed it by one item."""
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*chunk_starts, len(sizes)])]
