"""A keyed permutation of ``0 .. size - 1`` that any task can evaluate for any index without a lookup table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import numpy.typing as npt

from rowgate.llm.arrays import mix, random_uint64

_N_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over the next even power of two, using cycle-walking to keep results below ``size``."""

    size: int
    key: int

    def forward(self, indices: npt.ArrayLike) -> np.ndarray:
        return self._walk(indices, random_uint64(self.key, _N_ROUNDS))

    def backward(self, positions: npt.ArrayLike) -> np.ndarray:
        return self._walk(positions, random_uint64(self.key, _N_ROUNDS)[::-1])

    def _walk(self, values: npt.ArrayLike, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(values, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"values must lie in 0..{self.size - 1}")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64((1 << half_bits) - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix(right + round_key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
