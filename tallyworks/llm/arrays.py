"""NumPy utilities used inside Spark tasks: hashing, run detection, ragged arrays and key lookup."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# An odd constant with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, a pseudorandom bijection."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the total row count."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices with a total size of about ``limit`` each, to within one item."""
    return (
        slice(*span)
        for span in pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


class Ragged(NamedTuple):
    """A ragged array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> "Ragged":
        list_array = (
            list_array.combine_chunks()
            if isinstance(list_array, pa.ChunkedArray)
            else list_array
        )
        return cls(
            list_array.flatten().to_numpy(),
            lengths_to_offsets(list_array.value_lengths().to_numpy()),
        )

    @classmethod
    def side_by_side(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the corresponding rows of several ragged arrays."""
        offsets = sum(array.bounds for array in arrays)
        values = np.empty(offsets[-1], arrays[0].values.dtype)
        write_offsets = offsets[:-1]
        for array in arrays:
            values[concat_ranges(write_offsets, array.lengths)] = array.values
            write_offsets = write_offsets + array.lengths
        return cls(values, offsets)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array, reinterpreting uint64 hashes as int64 since Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), values)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def rows(self, indices: np.ndarray) -> "Ragged":
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        return Ragged(
            self.values[concat_ranges(self.bounds[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_start = np.append(is_run_start(values), True)
        is_start[self.bounds] = True
        run_offsets = np.flatnonzero(is_start)
        return Ragged(
            values[run_offsets[:-1]], np.searchsorted(run_offsets, self.bounds)
        ), np.diff(run_offsets)

    def distinct(self) -> "Ragged":
        return self.tally()[0]


class KeyIndex:
    """Constant-time lookup in a sorted array of distinct hashes, using a directory keyed on their leading bits."""

    def __init__(self, keys: np.ndarray):
        bits = (4 * len(keys) + 1).bit_length()
        self.shift = 64 - bits
        self.directory = np.searchsorted(
            keys, np.arange(1 << bits, dtype=np.uint64) << self.shift
        ).astype(np.int32)
        self.keys = np.append(keys, np.uint64(2**64 - 1))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash in the index, or -1 if it is not found."""
        positions = self.directory[(hashes >> self.shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self.keys[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self.keys[positions[pending]] < hashes[pending]]
        return np.where(
            (self.keys[positions] == hashes) & (positions < len(self.keys) - 1),
            positions,
            -1,
        )

    def known(self, hashes: Ragged) -> Ragged:
        """Map each row's hashes to their positions, dropping hashes that are not in the index."""
        positions = self.find(hashes.values)
        return Ragged(positions, hashes.bounds).where(positions >= 0)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
