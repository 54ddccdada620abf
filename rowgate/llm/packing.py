"""Best-fit decreasing bin packing of documents into training sequences, to reduce truncation and padding.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from rowgate.llm.arrays import Ragged, concat_ranges
from rowgate.llm.frames import select_id_and_text, materialize_result
from rowgate.llm.tasks import make_record_batch, map_sorted_partitions, map_texts
from rowgate.llm.vocabulary import ENCODING_PORTION_BYTES, Vocabulary


class BestFitPacker:
    """Indexes bins by free space in a segment tree to find the best fit in ``log(capacity)`` steps.

    Leaf ``r`` stores ``r`` while some bin has exactly that much free space, and each internal node stores the
    maximum of its children. The leftmost leaf that is large enough is therefore the best fit.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.n_bins = 0
        self._n_leaves = 1 << (capacity - 1).bit_length()
        self._tree = [0] * (2 * self._n_leaves)
        self._bins_by_room: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it, or in a new bin. Return the bin id and the item's offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(f"a length of {length} does not lie in 1..{self.capacity}")
        if self._tree[1] < length:
            bin_id, free_space = self.n_bins, self.capacity
            self.n_bins += 1
        else:
            node = 1
            while node < self._n_leaves:
                node = 2 * node + (self._tree[2 * node] < length)
            free_space = node - self._n_leaves
            bin_id = self._bins_by_room[free_space].pop()
            if not self._bins_by_room[free_space]:
                self._set_leaf(free_space, 0)
        if remaining := free_space - length:
            self._bins_by_room.setdefault(remaining, []).append(bin_id)
            self._set_leaf(remaining, remaining)
        return bin_id, self.capacity - free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._n_leaves + free_space
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, *, capacity: int, end_id: int
) -> DataFrame:
    """Run :func:`split_into_pieces` and :func:`pack_pieces` to get each piece's token ids and sequence position."""
    return pack_pieces(
        split_into_pieces(docs, vocabulary, capacity=capacity, end_id=end_id),
        capacity=capacity,
    )


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result only if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Every row is encoded in full, including duplicates and rows with a
    null id. A null or empty text yields only ``end_id``. Other columns are ignored, and empty input returns no rows.
    """

    def encode_and_split(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids = vocabulary.encode(batch["text"], end_id)
        n_pieces = -(-token_ids.sizes // capacity)
        row_idx = np.repeat(np.arange(len(batch)), n_pieces)
        piece_idx = concat_ranges(n_pieces)
        lengths = np.minimum(token_ids.sizes[row_idx] - piece_idx * capacity, capacity)
        return make_record_batch(
            doc_id=batch["doc_id"].take(row_idx),
            piece=piece_idx.astype(np.int32),
            start=piece_idx * capacity,
            length=lengths,
            ids=Ragged.of_sizes(
                token_ids.values.astype("<u4", copy=False), lengths
            ).to_binary(),
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(
        select_id_and_text(docs), encode_and_split, schema, ENCODING_PORTION_BYTES
    )


def pack_pieces(
    pieces: DataFrame, *, capacity: int, lot_size: int = 20_000
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` based on its ``length``, which must be in 1..capacity.

    Rows are hashed into partitions of about ``lot_size`` rows, which are packed independently. All partitions have
    the same length distribution, so this costs about one extra sequence per partition compared with global packing.
    Sequences are filled contiguously from offset 0; their ids are unique but not consecutive.

    Duplicate rows are placed separately, and ties in length are broken deterministically for the same input
    partitions. Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    row_struct = struct("*").alias("row")
    with_row_ids = pieces.drop("sequence_id", "offset").select(
        row_struct, monotonically_increasing_id().alias("number")
    )
    # Materialize the row ids so that a retried task assigns its rows to the same partitions.
    materialized = materialize_result(with_row_ids, "pieces")
    n_lots = max(1, -(-materialized.count() // lot_size))
    row_hash = xxhash64("number")
    length = coalesce(col("row.length").cast("long"), lit(0))
    keyed_rows = materialized.withColumns(
        {"part": pmod(row_hash, lit(n_lots)), "length": length}
    )
    schema = (
        StructType([keyed_rows.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = map_sorted_partitions(
        keyed_rows,
        range(n_lots),
        [desc("length"), row_hash],
        partial(_pack_partition, capacity, n_lots),
        schema,
    )
    return packed.select("row.*", "sequence_id", "offset")


def _pack_partition(
    capacity: int, n_lots: int, lot: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    packer = BestFitPacker(capacity)
    for batch in batches:
        bin_ids, offsets = np.array(
            [packer.place(length) for length in batch["length"].to_pylist()]
        ).T
        yield make_record_batch(
            row=batch["row"], sequence_id=bin_ids * n_lots + lot, offset=offsets
        )
