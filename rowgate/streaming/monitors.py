"""Streaming queries that maintain data quality metrics.

Metrics that span micro-batches are kept in Spark's state store, so they survive restarts and no
message is read twice. Partial aggregation before the shuffle limits a hot key to one row per task.
There is no watermark, so late messages are always counted.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    hour,
    isnotnull,
    lit,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from rowgate.functions.columns import column
from rowgate.operators.binding import Tables
from rowgate.operators.decoding import PAYLOAD
from rowgate.operators.scoring import Verdicts, add_verdicts, is_valid
from rowgate.plans.validation import validate
from rowgate.rules import RuleSet
from rowgate.session import cached, has_rows, session_settings
from rowgate.sources.keyed_table import KeyedTable
from rowgate.sources.layers import BatchTable
from rowgate.streaming.batches import MessageStream, MicroBatch

# State with one entry per ID outgrows the heap, so store it on disk in RocksDB with changelog checkpointing.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_micro_batch_checks(
    spark: SparkSession,
    stream: MessageStream,
    rules: RuleSet,
    report: BatchTable,
    by: Sequence[str] = (),
    tables: Tables | None = None,
) -> StreamingQuery:
    """Validate each micro-batch independently and append its report with the ``batch_id``. Supports all rule types.

    Empty micro-batches are skipped, and a replayed batch overwrites its previous report.
    """
    messages_df = stream.decoded(spark).drop(PAYLOAD)
    # Simple row rules are aggregated in a single pass, so they do not benefit from caching.
    needs_cache = (
        bool(rules.table_rules)
        or Verdicts.on(messages_df, rules, tables, by, skip_faulty=True).need_joins
    )

    def validate_batch(batch: MicroBatch) -> None:
        if not has_rows(batch.rows):
            return
        with cached(batch.rows) if needs_cache else nullcontext():
            results_df = validate(
                batch.rows, rules, by=by, fields=stream.schema.names, tables=tables
            )
            report.append(
                results_df.withColumn("batch_id", lit(batch.id).cast("bigint")),
                batch.key,
            )

    return stream.start(messages_df, validate_batch)


def start_running_checks(
    spark: SparkSession, stream: MessageStream, rules: RuleSet, report: KeyedTable
) -> StreamingQuery:
    """Maintain a running data quality report for each group of messages across micro-batches.

    ``report`` is keyed by the grouping columns, such as the date or the sender, and by ``rule_no``.
    Rules that need all of a group's rows at once, such as exact distinct counts, get the outcome ERROR.
    The streaming state depends on the rules, so changing them requires a new checkpoint and report.
    """
    group_columns = [key for key in report.keys if key != "rule_no"]
    results_df = validate(
        stream.decoded(spark), rules, by=group_columns, fields=stream.schema.names
    )
    return _start_upsert_stream(stream, results_df, report)


def start_hourly_fail_rates(
    spark: SparkSession,
    stream: MessageStream,
    rules: RuleSet,
    report: KeyedTable,
    late_after_minutes: int = 10,
) -> StreamingQuery:
    """Maintain running counts of total, invalid and late messages per ``sent_date`` and ``sent_hour``.

    Messages without ``sent_at`` fall back to ``received_at``.
    """
    messages_df = stream.decoded(spark)
    if "sent_at" not in messages_df.columns:
        messages_df = messages_df.withColumn("sent_at", col("received_at"))
    event_time = coalesce("sent_at", "received_at")
    invalid_count = count_if(~is_valid(rules))
    hourly_df = (
        add_verdicts(messages_df, rules)
        .groupBy(
            to_date(event_time).alias("sent_date"), hour(event_time).alias("sent_hour")
        )
        .agg(
            count("*").alias("total"),
            invalid_count.alias("invalid_rows"),
            expr(
                f"count_if(received_at > sent_at + INTERVAL {late_after_minutes:d} MINUTES) AS late_rows"
            ),
            (100 * invalid_count / count("*")).alias("fail_rate"),
        )
    )
    return _start_upsert_stream(stream, hourly_df, report)


def start_duplicate_monitor(
    spark: SparkSession,
    stream: MessageStream,
    duplicates_table: KeyedTable,
    message_id: Column | str = "message_id",
) -> StreamingQuery:
    """Track values of the key column of ``duplicates_table`` that appear in more than one message.

    ``message_id`` uniquely identifies a message; for a Kafka topic, use a struct of partition and offset.
    """
    (key,) = map(column, duplicates_table.keys)
    key_counts_df = (
        stream.decoded(spark)
        .where(isnotnull(key))
        .groupBy(key)
        .agg(
            count("*").alias("occurrences"),
            F.min(message_id).alias("first_message_id"),
            F.min("process_date").alias("first_date"),
            F.max("process_date").alias("last_date"),
        )
    )
    with session_settings(spark, _ROCKSDB_STATE_CONFIG):
        return _start_upsert_stream(
            stream, key_counts_df.where("occurrences > 1"), duplicates_table
        )


def _start_upsert_stream(
    stream: MessageStream, aggregated_df: DataFrame, table: KeyedTable
) -> StreamingQuery:
    return stream.start(
        aggregated_df,
        lambda batch: table.merge(batch.rows, batch.key, one_per_key=True),
    )
