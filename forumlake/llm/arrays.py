"""NumPy helpers for ragged arrays, stored as a flat values array plus list offsets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """An array of variable-length lists, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> RaggedArray:
        """Convert an Arrow list array, treating null lists as empty."""
        return cls.of_sizes(
            to_numpy(list_array.flatten()),
            to_numpy(list_array.value_lengths().fill_null(0)),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    @property
    def places(self) -> np.ndarray:
        """The index of each value within its list."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.sizes)

    def sums(self) -> np.ndarray:
        is_nonempty = self.sizes > 0
        totals = np.zeros(len(is_nonempty), self.values.dtype)
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty]
        )
        return totals

    def take(self, indices: np.ndarray) -> RaggedArray:
        sizes = self.sizes[indices]
        return RaggedArray.of_sizes(
            self.values[concat_ranges(self.offsets[indices], sizes)], sizes
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(values.shape, -1)
    indices = np.searchsorted(sorted_keys, values).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed
