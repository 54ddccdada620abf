"""Cross-polytope LSH: apply a random rotation to a vector and hash it to the nearest signed axis.

The rotation is approximated by three Hadamard transforms interleaved with random sign flips. See Andoni et al.,
"Practical and Optimal LSH for Angular Distance" (2015). The sign bits of a rotated vector also form a compact SimHash
sketch of its direction; see Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002).
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rowgate.llm.arrays import random_uint64

SKETCH_BITS = 128

_MIN_WIDTH = 64
_N_TRANSFORMS = 3
_ROWS_PER_CELL = 16
_TRIAL_PAIRS = 4000
_CELLS_PER_BATCH = 1 << 16

# Rounding error can flip the sign of near-zero rotated components, so even parallel vectors can differ in a few bits.
_ROUNDED_BITS = SKETCH_BITS // 8


@dataclass(frozen=True)
class CrossPolytopeHasher:
    """Multi-probe LSH with ``n_tables`` tables of ``n_hashes`` hashes, probing the ``n_probes`` nearest cells in each."""

    width: int
    n_hashes: int
    n_tables: int
    n_probes: int
    seed: int

    @classmethod
    def design(
        cls,
        dimensions: int,
        n_rows: int,
        threshold: float,
        *,
        miss: float,
        n_probes: int,
        seed: int,
    ) -> CrossPolytopeHasher:
        """Build a hasher with small buckets and a false negative rate of ``miss`` for pairs at ``threshold``.

        The per-table collision probability depends only on the angle, so it is estimated from random pairs.
        """
        width = max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())
        n_hashes = max(
            2, math.ceil(math.log(max(n_rows / _ROWS_PER_CELL, 1), 2 * width))
        )
        hasher = cls(width, n_hashes, 1, n_probes, seed)

        left, orthogonal = np.random.default_rng(0).standard_normal(
            (2, _TRIAL_PAIRS, width)
        )
        left /= np.linalg.norm(left, axis=1, keepdims=True)
        orthogonal -= left * (left * orthogonal).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
        collisions = (
            hasher.buckets(left)[:, :, None] == hasher.buckets(right)[:, None, :]
        ).any(axis=(1, 2))
        collision_prob = (collisions.sum() + 1) / (_TRIAL_PAIRS + 2)
        return dataclasses.replace(
            hasher, n_tables=math.ceil(math.log(miss) / math.log(1 - collision_prob))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ``n_tables * n_probes`` bucket ids of each vector in ascending order."""
        return np.vstack(
            [self._buckets(columns) for columns in self._as_columns(vectors)]
        )

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return ``SKETCH_BITS`` sign bits per vector as 64-bit words, using rotations independent of the buckets."""
        rotations = self._rotations(~self.seed, -(-SKETCH_BITS // self.width))
        packed = []
        for columns in self._as_columns(vectors):
            rotated = np.vstack([_rotate(columns, rotation) for rotation in rotations])
            packed.append(np.packbits(rotated[:SKETCH_BITS].T > 0, axis=1))
        return np.ascontiguousarray(np.vstack(packed)).view("<u8")

    def _buckets(self, columns: np.ndarray) -> np.ndarray:
        all_rotations = self._rotations(self.seed, self.n_tables * self.n_hashes)
        n_vectors = columns.shape[1]
        table_buckets = []
        for table_index, rotations in enumerate(np.split(all_rotations, self.n_tables)):
            cells = np.full((n_vectors, 1), table_index)
            cell_scores = np.zeros((n_vectors, 1), np.float32)
            for rotation in rotations:
                rotated = _rotate(columns, rotation)
                axes, axis_scores = _top_k(
                    np.vstack([rotated, -rotated]).T, self.n_probes
                )
                cells = (cells[:, :, None] * 2 * self.width + axes[:, None, :]).reshape(
                    n_vectors, -1
                )
                combined_scores = (
                    cell_scores[:, :, None] + axis_scores[:, None, :]
                ).reshape(n_vectors, -1)
                top_indices, cell_scores = _top_k(combined_scores, self.n_probes)
                cells = np.take_along_axis(cells, top_indices, axis=1)
            table_buckets.append(cells)
        return np.sort(np.hstack(table_buckets), axis=1)

    def _as_columns(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of column vectors, zero-padded to ``width`` and sized to fit the CPU cache."""
        batch_size = max(1, _CELLS_PER_BATCH // self.width)
        for batch in np.split(vectors, range(batch_size, len(vectors), batch_size)):
            columns = np.zeros((self.width, len(batch)), np.float32)
            columns[: batch.shape[1]] = batch.T
            yield columns

    def _rotations(self, seed: int, count: int) -> np.ndarray:
        bits = random_uint64(seed, count * _N_TRANSFORMS * self.width) >> 63
        return (1 - 2 * bits.astype(np.float32)).reshape(
            count, _N_TRANSFORMS, self.width, 1
        )


def max_sketch_distance(threshold: float, miss: float) -> int:
    """Return a Hamming distance cutoff that pairs at cosine ``threshold`` exceed with probability at most ``miss``."""
    flip_prob = math.acos(threshold) / math.pi
    cdf = 0.0
    for distance in range(SKETCH_BITS):
        cdf += (
            math.comb(SKETCH_BITS, distance)
            * flip_prob**distance
            * (1 - flip_prob) ** (SKETCH_BITS - distance)
        )
        if cdf >= 1 - miss and distance >= _ROUNDED_BITS:
            return distance
    return SKETCH_BITS


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized fast Walsh-Hadamard transform to each column. The length must be a power of two."""
    result = columns.copy()
    n_groups = len(columns) // 2
    while n_groups:
        upper, lower = result.reshape(n_groups, 2, -1).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
        n_groups //= 2
    return result


def _rotate(columns: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    for signs in rotation:
        columns = hadamard_transform(columns * signs)
    return columns


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` indices and values per row. Ties resolve to the lowest index on every platform."""
    remaining = values.copy()
    rows = np.arange(len(values))
    indices = np.empty((len(values), k), np.int64)
    for rank in range(k):
        indices[:, rank] = remaining.argmax(axis=1)
        remaining[rows, indices[:, rank]] = -np.inf
    return indices, np.take_along_axis(values, indices, axis=1)
