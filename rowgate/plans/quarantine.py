"""Quarantine triage: find unresolved rows and count failures by rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from rowgate.functions.columns import column, quoted
from rowgate.plans.routing import RULES_VERSION
from rowgate.session import get_shared_folder
from rowgate.sources.layers import Lake
from rowgate.sources.rule_history import HISTORY_FIELDS, rule_history
from rowgate.sources.tables import create_literal_df


def failures_by_rule(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count the evaluated (``judged``) and ``failed`` quarantined rows for each distinct rule in the lake's history.

    Rules are identified by fingerprint, regardless of their position in the rule file. ``first_version`` and
    ``last_version`` are 1-based version numbers of that file. Only the verdict columns are read.
    """
    history = rule_history(spark, lake)
    labels = sorted({rule["rule_name"] for rule in history})
    verdict_ddl = "".join(f", {quoted(label)} boolean" for label in labels)
    quarantine_df = lake.quarantine.read(spark, f"{RULES_VERSION} string{verdict_ddl}")
    failures = array(
        *(expr(f"count_if({quoted(label)} IS NOT TRUE)") for label in labels)
    ).cast("array<bigint>")
    counts_df = quarantine_df.groupBy(RULES_VERSION).agg(
        count("*").alias("rows"), failures.alias("unmet")
    )
    indexed_rules = [
        {**rule, "place": labels.index(rule["rule_name"])} for rule in history
    ]
    return (
        create_literal_df(spark, indexed_rules, f"{HISTORY_FIELDS}, place int")
        .join(counts_df, RULES_VERSION, "left")
        .groupBy("fingerprint", "rule_type", "column_name")
        .agg(
            F.min("version_no").alias("first_version"),
            F.max("version_no").alias("last_version"),
            expr("coalesce(sum(rows), 0) AS judged"),
            expr("coalesce(sum(unmet[place]), 0) AS failed"),
        )
    )


def find_corrections(messages_df: DataFrame, key: str, is_valid: Column) -> DataFrame:
    """Match each invalid message to the next valid one for its ``key``, ordered by ``received_at`` and ``message_id``.

    Returns ``message_id``, the key, ``corrected_by``, ``wait_seconds`` and a ``state``: ``no_id``, ``corrected``,
    ``stale`` (only an earlier message was valid) or ``never_valid``.

    To limit skew, the search runs within hourly buckets and then across each key's buckets. Even for a hot key,
    a window partition holds at most one hour of messages, or one row per hour.
    """
    get_shared_folder(messages_df.sparkSession)
    sort_key = struct("received_at", "message_id")
    hour_bucket = expr("timestampdiff(HOUR, TIMESTAMP_NTZ '0001-01-01', received_at)")
    bucketed_df = messages_df.select(
        "message_id",
        "received_at",
        column(key).alias("key"),
        when(isnull(column(key)), col("message_id"))
        .otherwise(hour_bucket)
        .alias("hour"),
        when(is_valid, sort_key).alias("valid"),
    ).checkpoint()

    def preceding(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    hourly_df = (
        bucketed_df.where("key IS NOT NULL")
        .groupBy("key", "hour")
        .agg(F.min("valid").alias("first_valid"))
    )
    hourly_df = hourly_df.select(
        "key",
        "hour",
        F.min("first_valid")
        .over(preceding(Window.partitionBy("key").orderBy(desc("hour"))))
        .alias("in_later_hour"),
        count("first_valid").over(Window.partitionBy("key")).alias("valid_hours"),
    )
    next_in_hour = F.min("valid").over(
        preceding(Window.partitionBy("key", "hour").orderBy(sort_key.desc()))
    )
    invalid_df = (
        bucketed_df.withColumn("in_hour", next_in_hour)
        .where("valid IS NULL")
        .join(hourly_df, ["key", "hour"], "left")
    )
    state = (
        when(isnull("key"), "no_id")
        .when(isnotnull("fix"), "corrected")
        .when(col("valid_hours") > 0, "stale")
        .otherwise("never_valid")
    )
    return invalid_df.withColumn("fix", coalesce("in_hour", "in_later_hour")).select(
        "message_id",
        col("key").alias(key),
        state.alias("state"),
        col("fix.message_id").alias("corrected_by"),
        expr("timestampdiff(SECOND, received_at, fix.received_at) AS wait_seconds"),
    )
