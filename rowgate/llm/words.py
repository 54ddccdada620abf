"""Vectorized word splitting, hashing and shingling for batches of text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rowgate.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    concat_ranges,
    mix,
    sizes_to_offsets,
)

WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in ``data``, a buffer of UTF-8 texts, each followed by a space."""

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordSpans:
        """Split texts on ASCII whitespace. A null text has no words."""
        return cls.split(*join_texts(texts))

    @classmethod
    def split(
        cls, data: bytes, text_offsets: np.ndarray, separators: bytes = WHITE_SPACE
    ) -> WordSpans:
        boundaries = np.flatnonzero(np.diff(isin_bytes(data, separators), prepend=True))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, *, lower: bool = False) -> Ragged:
        """Return a 64-bit hash for each word of each text. If ``lower`` is set, lowercase ASCII letters first."""
        data = self.data.lower() if lower else self.data
        return Ragged(
            hash_spans(data, self.starts, self.ends - self.starts), self.offsets
        )


def join_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each followed by a space, and return the byte buffer and the text offsets."""
    encoded = Ragged.from_binary(texts)
    return b" ".join([*encoded.rows(), b""]), sizes_to_offsets(encoded.sizes + 1)


def isin_bytes(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash variable-length spans of ``data`` in 8-byte blocks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    hashes = mix(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )

    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) >> 3
    span_idx = np.repeat(long_spans, n_tail_blocks)
    block_offsets = (concat_ranges(n_tail_blocks) + 1) << 3
    blocks = (
        uint64_view[starts[span_idx] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - block_offsets, 8)]
    )
    tail_hashes = Ragged.of_sizes(
        mix(blocks - block_offsets.astype(np.uint64) * GOLDEN_RATIO_64), n_tail_blocks
    ).reduce()
    hashes[long_spans] = mix(hashes[long_spans] + tail_hashes)
    return hashes


def hash_ngrams(hashes: Ragged, ngram_size: int) -> Ragged:
    """Hash the n-grams of each row. A row shorter than ``ngram_size`` produces one hash, or none if it is empty."""
    sizes = hashes.sizes
    padded, _ = hashes.spaced(ngram_size - 1)
    window_hashes = padded[: len(padded) - ngram_size + 1].copy()
    for step in range(1, ngram_size):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[step : step + len(window_hashes)]
    counts = np.maximum(sizes - ngram_size + 1, np.minimum(sizes, 1))
    row_starts = hashes.offsets[:-1] + np.arange(1, len(sizes) + 1) * (ngram_size - 1)
    return Ragged.of_sizes(
        mix(window_hashes[np.repeat(row_starts, counts) + concat_ranges(counts)]),
        counts,
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return each text's distinct word shingles as sorted 64-bit hashes, lowercasing ASCII letters first."""
    return hash_ngrams(WordSpans.of(texts).hashes(lower=True), shingle_size).tally()[0]
