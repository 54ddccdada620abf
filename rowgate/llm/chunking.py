"""Content-defined chunking of texts with a gear rolling hash.

The hash shifts left by one bit and adds a table value for each byte, so it always covers the last 32 bytes.
A chunk boundary follows each word whose end-of-word hash exceeds those of the three words on either side.
Boundaries therefore depend only on local context: an insertion moves nearby boundaries and leaves the rest unchanged.
Chunks have seven words on average.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rowgate.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    concat_ranges,
    mix,
    sizes_to_offsets,
    random_uint64,
)
from rowgate.llm.words import WHITE_SPACE, WordSpans, isin_bytes

HORIZON = 3

_GEAR_WINDOW_BYTES = 32

# A random value for each byte.
GEAR_TABLE = random_uint64(0, 256).astype(np.uint32)


class Chunks(NamedTuple):
    """Per-chunk arrays: text index within the batch, word offset within the text, word count and content hash."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    digest: np.ndarray

    def is_first_in_text(self) -> np.ndarray:
        order = np.argsort(self.digest, kind="stable")
        is_first = np.ones(len(order), bool)
        is_first[order[1:]] = (np.diff(self.digest[order]) != 0) | (
            np.diff(self.text[order]) != 0
        )
        return is_first


def gear_hashes(words: WordSpans) -> Ragged:
    """Compute the gear hash at the end of each word, resetting for each text. Whitespace runs count as one space."""
    codes = np.frombuffer(words.data, np.uint8).copy()
    keep_mask = ~isin_bytes(words.data, WHITE_SPACE)
    codes[words.ends], keep_mask[words.ends] = ord(" "), True
    rolling_hashes = GEAR_TABLE.take(np.append(np.uint8(0), codes[keep_mask]))
    for shift in (1, 2, 4, 8, 16):
        rolling_hashes[shift:] += rolling_hashes[:-shift] << shift

    starts = _normalized_word_offsets(words)
    ends = starts[1:] - 1
    text_starts = np.repeat(starts[words.offsets[:-1]], words.counts)
    hashes = rolling_hashes[ends]
    bytes_read = ends - text_starts
    partial_windows = np.flatnonzero(bytes_read < _GEAR_WINDOW_BYTES)
    hashes[partial_windows] -= rolling_hashes[
        text_starts[partial_windows]
    ] << bytes_read[partial_windows].astype(np.uint32)
    return Ragged(hashes, words.offsets)


def split_into_chunks(words: WordSpans) -> Chunks:
    """Split each text into non-overlapping chunks that cover all of its words."""
    hashes = gear_hashes(words)
    padded, positions = hashes.spaced(HORIZON)
    neighbor_max = np.zeros_like(padded)
    for shift in range(1, HORIZON + 1):
        np.maximum(neighbor_max[shift:], padded[:-shift], out=neighbor_max[shift:])
        np.maximum(neighbor_max[:-shift], padded[shift:], out=neighbor_max[:-shift])

    is_boundary = np.append(True, hashes.values > neighbor_max[positions])
    is_boundary[words.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    digests = Ragged(
        mix(
            words.hashes().values
            + concat_ranges(lengths).astype(np.uint64) * GOLDEN_RATIO_64
        ),
        boundaries,
    ).reduce()
    text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    return Chunks(text_indices, starts - words.offsets[text_indices], lengths, digests)


def chunk_context_ranges(
    words: WordSpans, chunks: Chunks
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch-relative word range that determines each chunk's two boundaries.

    Any text containing these words produces the same chunk. For a chunk near either end of its text, the range
    extends beyond that text.
    """
    starts = _normalized_word_offsets(words)
    first_word = words.offsets[chunks.text] + chunks.start
    first_byte = starts[np.maximum(first_word - HORIZON, 0)] - 1 - _GEAR_WINDOW_BYTES
    return (
        np.searchsorted(starts, first_byte, side="right") - 1,
        first_word + chunks.length + HORIZON,
    )


def _normalized_word_offsets(words: WordSpans) -> np.ndarray:
    """Return each word's byte offset as if every word were followed by a single space."""
    return sizes_to_offsets(words.ends - words.starts + 1)
