"""NumPy helpers used inside Spark tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import numpy.typing as npt
import pyarrow as pa

# 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_MAX_MATRIX_CELLS = 1 << 22


class Ragged(NamedTuple):
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: npt.ArrayLike) -> Ragged:
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def from_lists(cls, lists: pa.Array) -> Ragged:
        """Build from an Arrow list array. Null lists become empty rows."""
        values = lists.flatten().to_numpy(zero_copy_only=False)
        return cls.of_sizes(values, lists.value_lengths().fill_null(0).to_numpy())

    @classmethod
    def from_binary(cls, blobs: pa.Array, dtype: npt.DTypeLike = np.uint8) -> Ragged:
        """Read the bytes of a binary or string column as ``dtype``. Nulls become empty rows."""
        blobs = blobs.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = blobs.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(blobs) + 1, 8 * blobs.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def sizes(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def rows(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def between(self, start: int, end: int) -> Ragged:
        offsets = self.offsets[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def where(self, mask: np.ndarray) -> Ragged:
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(
        self, ufunc: np.ufunc = np.add, dtype: npt.DTypeLike = None
    ) -> np.ndarray:
        """Reduce each row with ``ufunc``. Empty rows reduce to zero."""
        nonempty_rows = np.flatnonzero(self.sizes)
        result = np.zeros(len(self.offsets) - 1, dtype or self.values.dtype)
        result[nonempty_rows] = ufunc.reduceat(
            self.values, self.offsets[nonempty_rows], dtype=result.dtype
        )
        return result

    def tally(self) -> tuple[Ragged, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows.rows():
            row.sort()
        is_run_start = np.ones(len(sorted_rows.values) + 1, bool)
        is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_run_start[self.offsets] = True
        return sorted_rows.where(is_run_start[:-1]), np.diff(
            np.flatnonzero(is_run_start)
        )

    def spaced(self, pad_width: int) -> tuple[np.ndarray, np.ndarray]:
        """Zero-pad around rows so that no window spans two. Return the padded array and each value's position in it."""
        positions = np.arange(len(self.values)) + (self.owners + 1) * pad_width
        padded = np.zeros(
            len(self.values) + len(self.offsets) * pad_width, self.values.dtype
        )
        padded[positions] = self.values
        return padded, positions

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(signed(self.values))
        )

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self.offsets) - 1, [None, offsets, data]
        )


def matrix_to_ragged(matrix: np.ndarray) -> Ragged:
    return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def signed(values: np.ndarray) -> np.ndarray:
    """Reinterpret uint64 values as int64, since Spark has no unsigned types."""
    return values.view(np.int64) if values.dtype == np.uint64 else values


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def random_uint64(seed: int, count: int) -> np.ndarray:
    """Generate pseudo-random 64-bit values that are reproducible across machines and NumPy versions."""
    state = mix(np.array([seed % 2**64], np.uint64))
    return mix(state + np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def sizes_to_offsets(sizes: npt.ArrayLike) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. size - 1`` for each size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find over index pairs. ``roots`` maps each index to the smallest index in its set."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def intersection_sizes(sets: Ragged) -> np.ndarray:
    """Return the pairwise intersection size matrix. Rows must be free of duplicates; the diagonal is undefined."""
    n_rows = len(sets.offsets) - 1
    order = np.argsort(sets.values)
    sorted_values = sets.values[order]
    is_duplicate = np.zeros(len(sorted_values) + 1, bool)
    is_duplicate[1:-1] = sorted_values[1:] == sorted_values[:-1]
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    rows = sets.owners[order[is_shared]]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    counts = np.zeros((n_rows, n_rows), np.int64)
    n_columns = columns[-1] + 1 if len(columns) else 0
    block_width = max(1, _MAX_MATRIX_CELLS // n_rows)
    for block_start in range(0, n_columns, block_width):
        block = slice(
            *np.searchsorted(columns, [block_start, block_start + block_width])
        )
        incidence = np.zeros(
            (n_rows, min(block_width, n_columns - block_start)), np.float32
        )
        incidence[rows[block], columns[block] - block_start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts
