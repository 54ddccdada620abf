"""Checkpointed micro-batch processing with ``foreachBatch``."""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from rowgate.operators.decoding import decode_payloads
from rowgate.operators.scoring import require_no_column_conflicts
from rowgate.sources.layers import PROCESS_DATE
from rowgate.sources.messages import MessageSource


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch whose ``key`` is stable across replays and unique across streams, even for equal batch IDs.

    ``may_be_replay`` is true only for the first batch after the query starts.
    """

    rows: DataFrame
    id: int
    key: str
    may_be_replay: bool


@dataclass(frozen=True)
class MessageStream:
    """A stream of JSON messages with a declared schema, checkpointed at ``checkpoint``.

    With a trigger ``interval``, such as ``"10 seconds"``, it runs until stopped. Otherwise it processes
    all available data and terminates; the next run resumes from the checkpoint.
    """

    source: MessageSource
    schema: StructType
    checkpoint: str
    interval: str | None = None

    def decoded(self, spark: SparkSession) -> DataFrame:
        return decode_with_process_date(
            self.source.open(spark, self.checkpoint), self.schema
        )

    def start(
        self, df: DataFrame, handler: Callable[[MicroBatch], object]
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with the new or updated rows of ``df`` in each micro-batch."""
        batch_counter = itertools.count()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_key = f"stream-{query_id[:13]}-{batch_id:08d}"
            handler(
                MicroBatch(
                    batch_df,
                    batch_id,
                    batch_key,
                    may_be_replay=next(batch_counter) == 0,
                )
            )

        writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def decode_with_process_date(messages_df: DataFrame, schema: StructType) -> DataFrame:
    """Decode messages and derive ``process_date`` from arrival time, which unlike the clock is stable on replay."""
    require_no_column_conflicts(messages_df, [PROCESS_DATE])
    return decode_payloads(
        messages_df.withColumn(PROCESS_DATE, to_date("received_at")), schema
    )
