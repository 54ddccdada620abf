"""DataFrame helpers shared by the corpus operators: materialization, key joins and deduplication by id."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, row_number, struct, to_json, xxhash64

from rowgate.session import new_run_folder, scratch_folder, session_settings

# Writes a DataFrame to shared storage and reads it back.
Store = Callable[[DataFrame], DataFrame]

# A hash table of this many 64-bit keys takes about 50 MB.
MAX_BROADCAST_KEYS = 1_000_000

_WRITE_SETTINGS = {
    # Shuffle files are not reused once the table is written, so clean them up without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_ROW_GROUP_BYTES = 16 << 20


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a ``Store`` for temporary tables that truncate lineage, survive executor loss and are deleted on exit."""
    table_ids = itertools.count()
    with scratch_folder(spark, purpose) as folder:
        yield lambda rows: write_table(rows, f"{folder}/{next(table_ids)}")


def materialize_result(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame that must outlive the scratch tables it was derived from."""
    return write_table(rows, new_run_folder(rows.sparkSession, purpose))


def write_table(rows: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    with session_settings(rows.sparkSession, _WRITE_SETTINGS):
        rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, mode, compression="zstd"
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi- or anti-join wide rows to a materialized table whose only column is the 64-bit join key.

    The keys are counted first. A small key set is broadcast to avoid shuffling ``rows``;
    otherwise a shuffle hash join is used to avoid a sort.
    """
    join_hint = "broadcast" if keys.count() <= MAX_BROADCAST_KEYS else "shuffle_hash"
    return rows.join(keys.hint(join_hint), keys.columns, how)


def join_by_key(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join wide rows to a narrow, materialized lookup table. If it is small, drop unmatched rows before the shuffle."""
    if lookup.count() <= MAX_BROADCAST_KEYS:
        rows = rows.join(broadcast(lookup.select(key)), key, "left_semi")
    return rows.join(lookup.hint("shuffle_hash"), key)


def wrap_rows_in_struct(rows: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the id and nest all columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return rows.select(
        col(id_column).cast("long").alias(id_column), struct("*").alias("row")
    )


def deduplicate_by_id(rows: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and deterministically keep one row per id.

    Only the id column is scanned to detect duplicates, and only rows with a duplicated id are ranked.
    """
    rows = rows.where(col(id_column).isNotNull())
    wrapped = wrap_rows_in_struct(rows, id_column)
    duplicate_ids = (
        wrapped.groupBy(id_column).count().where("count > 1").select(id_column)
    )
    if not duplicate_ids.count():
        return rows
    duplicate_ids = materialize_result(duplicate_ids, "repeated-ids")
    window = Window.partitionBy(id_column).orderBy(xxhash64(to_json("row")))
    deduped = (
        filter_by_keys(wrapped, duplicate_ids)
        .withColumn("rank", row_number().over(window))
        .where("rank = 1")
    )
    return (
        filter_by_keys(wrapped, duplicate_ids, "left_anti")
        .union(deduped.drop("rank"))
        .select("row.*")
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )
