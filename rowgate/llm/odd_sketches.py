"""MinHash signatures, LSH bands and odd sketches for estimating Jaccard similarity.

Each MinHash sample flips one bit of a bitmap. Samples that two sets share cancel out in the XOR of their bitmaps,
so its population count reflects only the samples that differ, which are few when the sets are similar. See
Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd Sketches" (2014).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from rowgate.llm.arrays import Ragged, mix, random_uint64


@dataclass(frozen=True)
class OddSketcher:
    """Builds sketches for finding sets with a Jaccard similarity of ``threshold`` or more.

    For a pair exactly at the threshold, the false negative rate is at most ``miss`` for LSH banding and
    ``miss / 10`` for the sketch filter. Both rates drop sharply as the similarity increases.
    """

    threshold: float
    n_samples: int = 256
    n_bits: int = 1024
    miss: float = 5e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.n_bits % 64:
            raise ValueError(
                "threshold must lie in (0, 1] and n_bits must be a multiple of 64"
            )

    @cached_property
    def band_shape(self) -> tuple[int, int]:
        """The most selective band count and samples per band that keep the false negative rate within ``miss``."""
        for width in range(self.n_samples, 0, -1):
            for n_bands in range(1, self.n_samples // width + 1):
                if (1 - self.threshold**width) ** n_bands <= self.miss:
                    return n_bands, width
        raise ValueError(
            f"{self.n_samples} samples are too few for a threshold of {self.threshold}"
        )

    @cached_property
    def max_distance(self) -> int:
        """The maximum Hamming distance for a candidate pair, derived from the exact distance distribution."""
        popcounts = np.arange(self.n_bits + 1)
        conditional_pmf = (popcounts == 0).astype(float)
        distance_pmf = np.zeros(len(popcounts))
        for n_diff in range(self.n_samples + 1):
            n_equal = self.n_samples - n_diff
            probability = (
                math.comb(self.n_samples, n_equal)
                * self.threshold**n_equal
                * (1 - self.threshold) ** n_diff
            )
            distance_pmf += probability * conditional_pmf
            for _ in range(2):
                clear_prob = conditional_pmf * popcounts / self.n_bits
                conditional_pmf = np.roll(clear_prob, -1) + np.roll(
                    conditional_pmf - clear_prob, 1
                )
        return int(np.searchsorted(np.cumsum(distance_pmf), 1 - self.miss / 10))

    def sample(self, sets: Ragged) -> np.ndarray:
        """Return a row of MinHash samples for each set of 64-bit hashes, with each sample salted by its position."""
        keys = random_uint64(self.seed, self.n_samples)
        elements = sets.values.astype(np.uint32) | 1
        nonempty = np.flatnonzero(sets.sizes)
        starts = sets.offsets[nonempty]
        permuted = np.empty_like(elements)
        min_hashes = np.zeros((self.n_samples, len(sets.sizes)), np.uint64)
        for row, multiplier in zip(min_hashes, keys.astype(np.uint32) | 1):
            row[nonempty] = np.minimum.reduceat(
                np.multiply(elements, multiplier, out=permuted), starts
            )
        return mix(np.ascontiguousarray(min_hashes.T) + keys)

    def bands(self, samples: np.ndarray) -> np.ndarray:
        n_bands, width = self.band_shape
        return (
            samples[:, : n_bands * width]
            .reshape(len(samples), n_bands, width)
            .sum(axis=2)
        )

    def fold(self, samples: np.ndarray) -> np.ndarray:
        """Return the odd sketch (parity bitmap) of each row of samples, packed into 64-bit words."""
        bit_indices = (samples % self.n_bits).astype(np.int64) + np.arange(
            len(samples)
        )[:, None] * self.n_bits
        parities = np.zeros(len(samples) * self.n_bits, np.uint8)
        np.add.at(parities, bit_indices.ravel(), np.uint8(1))
        return (
            np.packbits(parities & 1)
            .view(np.uint64)
            .reshape(len(samples), self.n_bits // 64)
        )

    def similarity(self, distance: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity from a Hamming distance returned by :func:`sketch_distance`."""
        parity_bias = np.maximum(1 - 2 * distance / self.n_bits, 1e-9)
        return np.maximum(
            1 + self.n_bits / (4 * self.n_samples) * np.log(parity_bias), 0
        )


def sketch_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right).sum(axis=-1)
