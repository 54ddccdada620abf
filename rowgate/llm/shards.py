"""Write token ids to flat binary shards, pre-shuffled into training order.

A shard directory contains ``shard-NNNNNN.bin`` files, a Parquet ``index`` with one row per sequence, and
``manifest.json``, which is written last. Sequences have a fixed byte size, so a trainer can read the files
sequentially and resume from any step with a single seek.
"""

from __future__ import annotations

import dataclasses
import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from rowgate.llm.arrays import Ragged, concat_ranges, sizes_to_offsets
from rowgate.llm.feistel import FeistelPermutation
from rowgate.llm.frames import select_id_and_text, scratch_tables, write_table
from rowgate.llm.tasks import (
    make_record_batch,
    map_partitions,
    map_sorted_partitions,
    iter_text_batches,
    rebatch_by_group,
)
from rowgate.llm.vocabulary import ENCODING_PORTION_BYTES, Vocabulary
from rowgate.sources import files
from rowgate.sources.tables import create_empty_df

_INDEX_SCHEMA = (
    "slot long, sequence_id long, shard long, byte_offset long, n_tokens long, ids_crc32 long, "
    "doc_ids array<long>, doc_offsets array<long>"
)


@dataclass(frozen=True)
class TokenShards:
    """A directory of token shards. ``dtype`` is the NumPy dtype of a token id, and ``n_tokens`` excludes padding."""

    path: str
    tokenizer: str
    dtype: str
    end_id: int
    sequence_length: int
    shard_sequences: int
    key: int
    n_tokens: int

    @classmethod
    def open(cls, path: str) -> TokenShards:
        """Open a fully written shard directory. Neither this method nor :meth:`read` requires a Spark session."""
        filesystem, directory = _resolve_filesystem(path)
        with filesystem.open_input_stream(f"{directory}/manifest.json") as manifest:
            return cls(path=path, **json.loads(manifest.read()))

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation from a sequence's corpus position to its slot (position in training order)."""
        return FeistelPermutation(self.n_sequences, self.key)

    def index(self, spark: SparkSession) -> DataFrame:
        """Return each sequence's slot, file offset, checksum, document ids and document offsets."""
        if not self.n_tokens:
            return create_empty_df(spark, _INDEX_SCHEMA)
        return spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")

    def read(self, start_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield sequences in training order, starting at ``start_slot``."""
        filesystem, directory = _resolve_filesystem(self.path)
        while start_slot < self.n_sequences:
            shard, row = divmod(start_slot, self.shard_sequences)
            with filesystem.open_input_file(
                f"{directory}/{_shard_name(shard)}"
            ) as file:
                file.seek(row * self.stride)
                while sequence := file.read(self.stride):
                    yield np.frombuffer(sequence, self.dtype)
            start_slot = (shard + 1) * self.shard_sequences


def write_token_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    *,
    end_id: int,
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
    key: int = 0,
    n_waves: int = 2,
) -> TokenShards:
    """Tokenize the corpus and write shards to ``path``, a new directory that all executors must be able to access.

    Documents are concatenated in ascending id order, each followed by ``end_id``, and split into sequences. The
    last sequence is padded with ``end_id``. A permutation keyed by ``key`` assigns each sequence its slot. Shards
    are written in ``n_waves`` passes, so executor disks hold only one pass's tokens at a time. The output is
    independent of ``n_waves`` and the partitioning, and task retries are idempotent.

    Rows are neither truncated nor deduplicated. Null ids sort first, and ties are broken by a hash of the text.
    A null or empty text produces only ``end_id``. Other columns are ignored, and empty input produces a manifest
    with no shards.
    """
    if min(sequence_length, shard_sequences, n_waves) < 1:
        raise ValueError(
            "sequence_length, shard_sequences and n_waves must be positive"
        )
    spark = docs.sparkSession
    if files.list_visible_names(spark, path):
        raise FileExistsError(path)
    dtype = "<u2" if max(vocabulary.size - 1, end_id) < 1 << 16 else "<u4"
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encode = partial(_encode_range, vocabulary, end_id, dtype)

    with scratch_tables(spark, "token-shards") as store:
        tokens_df = store(
            map_partitions(
                sorted_df, encode, "doc_id long, part long, end long, ids binary"
            )
        )
        part_starts = _collect_partition_offsets(tokens_df)
        metadata = (
            vocabulary.version,
            dtype,
            end_id,
            sequence_length,
            shard_sequences,
            key,
            int(part_starts[-1]),
        )
        shards = TokenShards(files.qualify_path(spark, path), *metadata)

        shards_per_wave = max(1, -(-shards.n_shards // n_waves))
        for first_shard in range(0, shards.n_shards, shards_per_wave):
            wave = range(
                first_shard, min(first_shard + shards_per_wave, shards.n_shards)
            )
            split_docs = partial(_split_into_fragments, shards, part_starts, wave)
            fragments_df = map_partitions(
                tokens_df, split_docs, "slot long, offset long, doc_id long, ids binary"
            )
            sharded_df = fragments_df.withColumn(
                "part", expr(f"slot div {shard_sequences}")
            )
            index_df = map_sorted_partitions(
                sharded_df,
                wave,
                ["slot", "offset"],
                partial(_write_shard, shards),
                _INDEX_SCHEMA,
            )
            write_table(index_df, f"{shards.path}/index", "append")

    manifest = {
        name: value
        for name, value in dataclasses.asdict(shards).items()
        if name != "path"
    }
    files.write_text(
        spark, f"{shards.path}/manifest.json", json.dumps(manifest, indent=2)
    )
    return shards


def _encode_range(
    vocabulary: Vocabulary, end_id: int, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize one range partition, recording each document's end offset within the partition."""
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in iter_text_batches(batches, ENCODING_PORTION_BYTES):
        ids = vocabulary.encode(batch["text"], end_id)
        packed_ids = Ragged(ids.values.astype(dtype), ids.offsets).to_binary()
        doc_ends = token_offset + ids.offsets[1:]
        yield make_record_batch(
            doc_id=batch["doc_id"],
            part=np.full(len(batch), partition_id),
            end=doc_ends,
            ids=packed_ids,
        )
        token_offset += len(ids.values)


def _collect_partition_offsets(tokens_df: DataFrame) -> np.ndarray:
    """Return each partition's global token offset, followed by the total. Collects one row per partition."""
    sizes = dict(tokens_df.groupBy("part").agg(F.max("end")).collect())
    return sizes_to_offsets(
        [
            sizes.get(partition_id, 0)
            for partition_id in range(max(sizes, default=0) + 1)
        ]
    )


def _split_into_fragments(
    shards: TokenShards,
    part_starts: np.ndarray,
    wave: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and keep the fragments that belong to the shards in ``wave``."""
    seq_len = shards.sequence_length
    for batch in batches:
        ids = Ragged.from_binary(batch["ids"], shards.dtype)
        doc_ends = part_starts[batch["part"].to_numpy()] + batch["end"].to_numpy()
        doc_starts = doc_ends - ids.sizes
        n_fragments = (doc_ends - 1) // seq_len - doc_starts // seq_len + 1
        row_idx = np.repeat(np.arange(len(batch)), n_fragments)
        sequence_ids = doc_starts[row_idx] // seq_len + concat_ranges(n_fragments)
        fragment_starts = np.maximum(doc_starts[row_idx], sequence_ids * seq_len)
        fragment_tokens = Ragged.of_sizes(
            ids.values,
            np.minimum(doc_ends[row_idx], (sequence_ids + 1) * seq_len)
            - fragment_starts,
        )
        slots = shards.order.forward(sequence_ids)
        fragments = make_record_batch(
            slot=slots,
            offset=fragment_starts % seq_len,
            doc_id=batch["doc_id"].take(row_idx),
            ids=fragment_tokens.to_binary(),
        )
        shard_ids = slots // shards.shard_sequences
        yield fragments.filter((shard_ids >= wave.start) & (shard_ids < wave.stop))


def _write_shard(
    shards: TokenShards, shard: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a shard's sorted fragments to a temporary file, yielding index rows, and rename it once complete."""
    filesystem, directory = _resolve_filesystem(shards.path)
    filesystem.create_dir(directory)
    temp_path = f"{directory}/.{_shard_name(shard)}.{TaskContext.get().taskAttemptId()}"

    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for fragments, offsets in rebatch_by_group(batches, ["slot"]):
            ids = Ragged.from_binary(fragments["ids"], shards.dtype)
            sizes = np.diff(ids.offsets[offsets])
            sequences = np.full(
                (len(sizes), shards.sequence_length), shards.end_id, shards.dtype
            )
            sequences[np.arange(shards.sequence_length) < sizes[:, None]] = ids.values
            file.write(sequences.tobytes())
            slots = fragments["slot"].to_numpy()[offsets[:-1]]
            yield make_record_batch(
                slot=slots,
                sequence_id=shards.order.backward(slots),
                shard=np.full(len(slots), shard),
                byte_offset=slots % shards.shard_sequences * shards.stride,
                n_tokens=sizes,
                ids_crc32=np.array([zlib.crc32(sequence) for sequence in sequences]),
                doc_ids=pa.ListArray.from_arrays(
                    offsets.astype(np.int32), fragments["doc_id"]
                ),
                doc_offsets=pa.ListArray.from_arrays(
                    offsets.astype(np.int32), fragments["offset"]
                ),
            )
    filesystem.move(temp_path, f"{directory}/{_shard_name(shard)}")


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    local_path = re.sub(r"^file:(//)?", "", path)
    if "://" not in local_path:
        return pyarrow.fs.LocalFileSystem(), local_path
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
