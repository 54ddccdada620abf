"""Streaming jobs that route the message log, including a crash recovery simulation."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rowgate.jobs.batch_routing import daily_layer_counts, read_routed_profiles
from rowgate.jobs.inputs import (
    BLOCKED_EMAILS,
    GRANTS,
    build_message_source,
    build_profile_stream,
)
from rowgate.plans.routing import Router
from rowgate.profiles import STANDARD_RULE_FILE, profile_schema, standard_rules
from rowgate.session import new_run_folder
from rowgate.sources.keyed_table import KeyedTable
from rowgate.sources.layers import Lake
from rowgate.sources.rule_files import PACKAGED_PREFIX
from rowgate.sources.tables import TableFolder
from rowgate.streaming.batches import MicroBatch
from rowgate.streaming.routing import route_messages, start_upserting


def stream_validate_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: decode, score, report on and route each micro-batch. Return the silver and quarantine rows."""
    return read_routed_profiles(
        spark, _route_messages(spark, data_dir, STANDARD_RULE_FILE), "message_id"
    )


def empty_rule_set_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a feed with an empty rule set and return daily row counts for each layer."""
    lake = _route_messages(spark, data_dir, f"{PACKAGED_PREFIX}new_feed")
    return (
        lake.read(spark, "id string, process_date date")
        .groupBy("process_date")
        .agg(
            expr("count_if(layer = 'silver') AS silver_rows"),
            expr("count_if(layer = 'quarantine') AS quarantine_rows"),
            expr("count_if(layer = 'silver' AND id IS NULL) AS null_ids"),
        )
    )


def stream_large_set_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages using the grants table and the email blocklist, and return each message's rule results."""
    lake = _route_messages(spark, data_dir, f"{PACKAGED_PREFIX}profile_access")
    routed_df = lake.read(
        spark,
        "message_id bigint, id_known boolean, email_allowed boolean, status string",
    )
    # The silver layer does not store rule results, since its rows pass every rule.
    result_exprs = (
        f"if(layer = 'silver', true, {label}) AS {label}"
        for label in ("id_known", "email_allowed")
    )
    return routed_df.selectExpr("message_id", *result_exprs, "status")


def stream_upsert_current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid profile for each id by ``sent_at``, regardless of arrival order."""
    run_dir = new_run_folder(spark, "current-profiles")
    target_table = KeyedTable(
        f"{run_dir}/current", keys=("id",), newest_by=("sent_at", "message_id")
    )
    stream = build_profile_stream(
        build_message_source(spark, data_dir, min_batches=3), run_dir
    )
    start_upserting(
        spark, stream, Router(standard_rules(), Lake.under(run_dir)), target_table
    ).awaitTermination()
    profile_ddl = profile_schema("name", "age", "role", "salary", "email").toDDL()
    return target_table.read(
        spark, f"id string, message_id bigint, {profile_ddl}, sent_at timestamp_ntz"
    ).drop("sent_at")


def stream_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between writing and committing a micro-batch, restart, and return daily counts per layer."""
    run_dir = new_run_folder(spark, "restart")
    lake = Lake.under(run_dir)
    stream = build_profile_stream(
        build_message_source(spark, data_dir, min_batches=3), run_dir
    )
    interrupted_batch_ids = []

    def simulate_crash(batch: MicroBatch) -> None:
        interrupted_batch_ids.append(batch.id)
        raise InterruptedError(f"rehearsed stop in micro-batch {batch.id}")

    try:
        route_messages(
            spark, STANDARD_RULE_FILE, stream, lake, after_batch=simulate_crash
        ).awaitTermination()
    except StreamingQueryException:
        if not interrupted_batch_ids:
            raise
    # The first restart replays the uncommitted batch and processes the rest of the log. The second is a no-op.
    for _ in range(2):
        route_messages(spark, STANDARD_RULE_FILE, stream, lake).awaitTermination()
    return daily_layer_counts(spark, lake, "message_id", "message_count")


def _route_messages(spark: SparkSession, data_dir: str, rule_file: str) -> Lake:
    run_dir = new_run_folder(spark, "stream")
    lake = Lake.under(run_dir)
    stream = build_profile_stream(build_message_source(spark, data_dir), run_dir)
    lookup_tables = TableFolder(spark, data_dir, [GRANTS, BLOCKED_EMAILS])
    route_messages(
        spark, rule_file, stream, lake, tables=lookup_tables
    ).awaitTermination()
    return lake
