"""Streaming message sources.

Every source provides at least the columns ``log_partition``, ``log_offset``, ``received_at`` and ``payload``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rowgate.sources import files

MESSAGE_LOG_SCHEMA = (
    "message_id bigint, log_partition int, log_offset bigint, received_at timestamp_ntz, "
    "sent_at timestamp_ntz, sender string, message_key string, payload binary"
)

_BATCH_BYTES_PER_CORE = 256 * 2**20
_MESSAGES_PER_TASK = 1_000_000


class MessageSource(Protocol):
    def open(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return a streaming DataFrame of messages for a query checkpointed at ``checkpoint``."""


@dataclass(frozen=True)
class TopicSource:
    """A Kafka topic. Offsets no longer available on the broker are skipped without failing the job.

    Each micro-batch reads up to ``max_messages_per_batch`` messages (by default one million per core).
    A topic partition with a large backlog is split across several tasks.
    """

    servers: str
    topic: str
    from_latest: bool = True
    max_messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, cores: int) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "latest" if self.from_latest else "earliest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(
                self.max_messages_per_batch or _MESSAGES_PER_TASK * cores
            ),
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
            **self.options,
        }

    def open(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        options = self.reader_options(spark.sparkContext.defaultParallelism)
        return topic_records_as_messages(
            spark.readStream.format("kafka").options(**options).load()
        )


@dataclass(frozen=True)
class FileSource:
    """A Parquet message log: either a landing directory or a single file.

    Each micro-batch reads up to ``max_files_per_batch`` files or, by default, ``batch_size_limit`` bytes.
    """

    path: str
    from_latest: bool = False
    max_files_per_batch: int | None = None
    schema: str = MESSAGE_LOG_SCHEMA

    def open(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        if self.from_latest:
            self._skip_backlog(spark, checkpoint)
        if self.max_files_per_batch:
            return self._stream(spark, maxFilesPerTrigger=self.max_files_per_batch)
        return self._stream(spark, maxBytesPerTrigger=batch_size_limit(spark))

    def _skip_backlog(self, spark: SparkSession, checkpoint: str) -> None:
        """On the first start, checkpoint existing files as processed without reading them. Restarts skip nothing."""
        # An empty backlog produces no commit, so a marker file records that the first start completed.
        marker_path = f"{checkpoint}/_BACKLOG_SKIPPED"
        if files.exists(spark, marker_path) or files.list_visible_names(
            spark, f"{checkpoint}/commits"
        ):
            return
        writer = self._stream(spark).writeStream.foreachBatch(
            lambda batch_df, batch_id: None
        )
        writer.option("checkpointLocation", checkpoint).trigger(
            availableNow=True
        ).start().awaitTermination()
        files.write_text(spark, marker_path, "")

    def _stream(self, spark: SparkSession, **rate_limits: int) -> DataFrame:
        reader = spark.readStream.schema(self.schema).options(**rate_limits)
        if files.exists(spark, self.path) and not files.is_folder(spark, self.path):
            # Spark only streams from directories and globs, so match a single file with a glob.
            parent_dir, separator, file_name = self.path.rpartition("/")
            return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")
        return reader.parquet(self.path)


def batch_size_limit(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, scaled to the cluster as batches are cached for validation."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def topic_records_as_messages(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka records to the message log columns, with the broker timestamp in UTC."""
    return kafka_df.select(
        col("partition").alias("log_partition"),
        col("offset").alias("log_offset"),
        expr(
            "timestampadd(MICROSECOND, unix_micros(timestamp), TIMESTAMP_NTZ '1970-01-01')"
        ).alias("received_at"),
        col("key").cast("string").alias("message_key"),
        col("value").alias("payload"),
    )
