"""Streaming queries that validate and store every message."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowgate.operators.binding import Tables
from rowgate.operators.decoding import PAYLOAD
from rowgate.operators.lookup import PreparedSets
from rowgate.operators.scoring import NullPolicy
from rowgate.plans.routing import Router
from rowgate.sources.keyed_table import KeyedTable
from rowgate.sources.layers import Lake
from rowgate.sources.rule_files import load_rules
from rowgate.streaming.batches import MessageStream, MicroBatch


def route_messages(
    spark: SparkSession,
    rule_file: str,
    stream: MessageStream,
    lake: Lake,
    *,
    tables: Tables | None = None,
    null_policy: NullPolicy = NullPolicy.PROPAGATE,
    after_batch: Callable[[MicroBatch], object] | None = None,
) -> StreamingQuery:
    """Start routing ``stream`` into ``lake``. The rule file is read once, so changes take effect on restart."""
    router = Router(
        load_rules(spark, rule_file), lake, tables=tables, null_policy=null_policy
    )
    return start_routing(spark, stream, router, after_batch)


def start_routing(
    spark: SparkSession,
    stream: MessageStream,
    router: Router,
    after_batch: Callable[[MicroBatch], object] | None = None,
) -> StreamingQuery:
    """Decode, score, report on and route every micro-batch. Quarantined rows keep their raw payload.

    ``after_batch`` runs after a batch is written but before it is committed to the checkpoint. If it raises,
    the query stops and the batch is replayed into the same partitions on restart.
    """
    return _start_stream(spark, stream, router, after_batch)


def start_upserting(
    spark: SparkSession,
    stream: MessageStream,
    router: Router,
    target_table: KeyedTable,
    after_batch: Callable[[MicroBatch], object] | None = None,
    *,
    to_silver: bool = False,
) -> StreamingQuery:
    """Like ``start_routing``, but upsert valid messages into ``target_table`` instead of, or in addition to, silver.

    A replay also replaces the batch's upsert, so rule changes neither lose messages nor leave stale rows.
    """
    return _start_stream(
        spark,
        stream,
        router,
        after_batch,
        publish=target_table.merge,
        to_silver=to_silver,
    )


def _start_stream(
    spark: SparkSession,
    stream: MessageStream,
    router: Router,
    after_batch: Callable[[MicroBatch], object] | None,
    **output_options: Any,
) -> StreamingQuery:
    """Start the routing query, failing fast if the rules are incompatible with the stream."""
    messages_df = stream.decoded(spark)
    quarantine_columns = (*router.quarantine_only, PAYLOAD)
    router = replace(
        router,
        fields=stream.schema.names,
        quarantine_only=quarantine_columns,
        prepared=PreparedSets(),
    )
    router.check(messages_df)

    def route_batch(batch: MicroBatch) -> None:
        is_new = not batch.may_be_replay
        router.route(
            batch.rows,
            batch.key,
            batch_id=batch.id,
            cache=True,
            first_attempt=is_new,
            **output_options,
        )
        if after_batch:
            after_batch(batch)

    return stream.start(messages_df, route_batch)
