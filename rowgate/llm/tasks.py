"""Helpers for running NumPy code on executors in batches of bounded size."""

from __future__ import annotations

import io
import itertools
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import StructType

import rowgate
from rowgate.llm.arrays import signed
from rowgate.session import new_run_folder
from rowgate.sources import files

# Sized so that the arrays derived from one chunk of text fit in the CPU cache.
TEXT_PORTION_BYTES = 1 << 19

# A shuffle creates one block per map/reduce task pair, so above this limit logical partitions share tasks.
MAX_TASKS = 50_000

_ARCHIVE = "rowgate-modules.zip"


def make_arrow_udf(
    compute: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a Spark UDF."""
    _ship_package(SparkSession.active())
    return arrow_udf(lambda *columns: compute(*columns), result_type)


def text_function(
    compute: Callable[..., pa.Array],
    result_type: str,
    portion_bytes: int = TEXT_PORTION_BYTES,
) -> Callable[..., Column]:
    """Like :func:`make_arrow_udf`, but call ``compute`` on chunks sized by the first column, which holds the text."""

    def compute_in_chunks(texts: pa.Array, *other_columns: pa.Array) -> pa.Array:
        chunks = _slice_by_bytes(texts, portion_bytes)
        result = pa.concat_arrays(
            [
                compute(texts[chunk], *(column[chunk] for column in other_columns))
                for chunk in chunks
            ]
        )
        _release_memory()
        return result

    return make_arrow_udf(compute_in_chunks, result_type)


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    _ship_package(rows.sparkSession)
    return rows.mapInArrow(compute, schema)


def map_texts(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    portion_bytes: int = TEXT_PORTION_BYTES,
) -> DataFrame:
    """Apply ``compute`` to batches sized by their ``text`` column. Each call may return any number of rows."""
    return map_partitions(
        rows,
        lambda batches: map(compute, iter_text_batches(batches, portion_bytes)),
        schema,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle by ``keys`` and call ``compute`` with batches of complete groups and their offsets.

    Most groups have only two or three rows, so the overhead of one call per group would dominate.
    The caller must bound the group size, and keys must not be null.
    """
    return map_partitions(
        rows.repartition(*keys).sortWithinPartitions(*keys),
        lambda batches: (
            compute(*groups) for groups in rebatch_by_group(batches, keys)
        ),
        schema,
    )


def map_sorted_partitions(
    rows: DataFrame,
    partition_ids: range,
    order: Sequence[Column | str],
    compute: Callable[[int, Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Shuffle by ``part`` and call ``compute`` with each logical partition's id and batches, sorted by ``order``.

    Each of ``partition_ids`` gets its own task. If there are more than ``MAX_TASKS``, each task processes a
    contiguous range of them sequentially. Empty partitions are skipped.
    """
    partitions_per_task = -(-len(partition_ids) // MAX_TASKS)
    task_id = expr(f"int((part - {partition_ids.start}) div {partitions_per_task})")
    partitioned_df = rows.repartitionById(
        -(-len(partition_ids) // partitions_per_task), task_id
    ).sortWithinPartitions("part", *order)

    def process_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[run]
            for batch in batches
            for run in _slice_by_value(batch["part"].to_numpy())
        )
        for partition_id, partition_batches in itertools.groupby(
            chunks, lambda chunk: chunk["part"][0].as_py()
        ):
            yield from compute(partition_id, partition_batches)

    return map_partitions(partitioned_df, process_partitions, schema)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], portion_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[chunk] for chunk in _slice_by_bytes(batch["text"], portion_bytes)
        )
        _release_memory()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group spans a batch boundary."""
    last_group = None
    for batch in batches:
        if last_group is not None:
            batch = pa.concat_batches([last_group, batch])
        key_changes = [
            pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        offsets = np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))
        last_group = batch[offsets[-1] :]
        if len(offsets) > 1:
            yield batch[: offsets[-1]], offsets
    if last_group is not None:
        yield last_group, np.array([0, len(last_group)])


def make_record_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: signed(x) if isinstance(x, np.ndarray) else x
            for name, x in columns.items()
        }
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return make_record_batch(**fields).to_struct_array()


def _slice_by_bytes(texts: pa.Array, portion_bytes: int) -> list[slice]:
    """Return slices of ``texts`` of roughly ``portion_bytes`` each. An oversized text is never split."""
    return _slice_by_value(
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // portion_bytes
    )


def _slice_by_value(values: np.ndarray) -> list[slice]:
    bounds = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def _release_memory() -> None:
    """Release unused memory from Arrow's pool so that idle workers don't hold memory that other workers need."""
    pa.default_memory_pool().release_unused()


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    package_dir = Path(rowgate.__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = files.qualify_path(spark, f"{new_run_folder(spark, 'modules')}/{_ARCHIVE}")
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
