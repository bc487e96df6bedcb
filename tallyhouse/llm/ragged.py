"""Variable-length lists stored as flat NumPy arrays of values and offsets, as in Arrow."""

from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


class RaggedArray(NamedTuple):
    """An array of variable-length lists, where list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, lists: list[list[int]], dtype: np.dtype) -> Self:
        """Build a ragged array from Python lists of integers."""
        sizes = np.fromiter(map(len, lists), np.int64)
        return cls(
            np.fromiter(chain.from_iterable(lists), dtype), sizes_to_offsets(sizes)
        )

    @classmethod
    def from_lists(cls, lists: pa.ListArray | pa.ChunkedArray) -> Self:
        """Build a ragged array from a numeric Arrow list column with no nulls."""
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        return cls(
            lists.flatten().to_numpy(),
            sizes_to_offsets(lists.value_lengths().to_numpy()),
        )

    @classmethod
    def from_bytes(cls, strings: pa.Array) -> Self:
        """Build a ragged array of bytes from an Arrow string or binary column with no nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def lists(self) -> list[np.ndarray]:
        """Return a NumPy view of each list."""
        bounds = self.bounds.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def sums(self, weights: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Return the per-list sum of ``weights``, which must have one entry per value."""
        totals = np.zeros(len(self.bounds) - 1, dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][non_empty], dtype=dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> Self:
        """Filter each list to the values where ``mask`` is true."""
        return type(self)(self.values[mask], sizes_to_offsets(self.sums(mask)))

    def distinct(self) -> Self:
        """Return the distinct values of each list in ascending order."""
        sorted_lists = self._replace(values=self.values.copy())
        for row in sorted_lists.lists():
            row.sort()
        is_run_start = run_start_mask(sorted_lists.values)
        is_run_start[self.bounds[:-1][self.sizes > 0]] = True
        return sorted_lists.where(is_run_start)

    def take(self, indices: np.ndarray) -> Self:
        """Select the lists at ``indices``, in the given order."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return type(self)(
            self.values[spans(self.bounds[indices], sizes)], sizes_to_offsets(sizes)
        )

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list column."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_bytes(self) -> pa.BinaryArray:
        """Convert to an Arrow binary column containing the raw bytes of each list."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
