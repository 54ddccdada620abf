"""Maintenance jobs for the profile feed's layers: compaction, reprocessing and quarantine reporting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    when,
)

from rowgate.jobs.batch_routing import RENAMED_ROLE_DATE, rule_result_ddl
from rowgate.jobs.inputs import (
    VALIDATED_FIELDS,
    read_dated_records,
    read_decoded_messages,
    build_message_source,
    build_profile_stream,
    union_all,
)
from rowgate.operators.scoring import add_verdicts, is_valid, unmet_rules
from rowgate.plans.maintenance import (
    compact_layers,
    redecode_quarantine,
    revalidate_layers,
    rerun_date,
)
from rowgate.plans.quarantine import failures_by_rule, find_corrections
from rowgate.plans.routing import REPORT_SCHEMA, Router, daily_row_rule_totals
from rowgate.profiles import (
    PROFILE_FIELDS,
    STANDARD_RULE_FILE,
    profile_schema,
    standard_rules,
    with_additional_roles,
    with_working_age,
)
from rowgate.rules import RuleSet, expect
from rowgate.session import new_run_folder
from rowgate.sources.layers import PROCESS_DATE, Lake
from rowgate.sources.rule_history import record_rules
from rowgate.streaming.routing import route_messages

FIRST_OPEN_DATE = dt.date(2025, 3, 28)
REORDERED_RULES_DATE = dt.date(2025, 2, 15)

# Alternative payload keys that some senders use for the email field.
OTHER_KEYS = {"email": ["Email", "e_mail"]}


def compact_closed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small streaming files in closed date partitions, and report row counts and before/after file counts."""
    lake = _route_messages(spark, data_dir, min_batches=3)
    partition_keys = ["layer", PROCESS_DATE]

    def count_files(alias: str) -> DataFrame:
        counts = union_all(
            layer.data_files(spark).withColumn("layer", lit(layer.name))
            for layer in lake.layers
        )
        return counts.select(*partition_keys, col("files").alias(alias))

    files_before = count_files("files_before")
    compact_layers(spark, lake, FIRST_OPEN_DATE)
    row_counts = (
        lake.read(spark, "message_id bigint, id string, process_date date")
        .groupBy(*partition_keys, (col(PROCESS_DATE) < FIRST_OPEN_DATE).alias("closed"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("message_id").alias("message_count"),
            count_distinct("id").alias("distinct_ids"),
        )
    )
    return row_counts.join(files_before, partition_keys).join(
        count_files("files_after"), partition_keys
    )


def redecode_quarantined_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-decode quarantined payloads, accepting alternative email keys and quoted numbers, and release valid rows."""
    lake = _route_messages(spark, data_dir)
    rules = standard_rules()
    redecoded = redecode_quarantine(
        spark, Router(rules, lake), profile_schema(), OTHER_KEYS, quoted_numbers=True
    )

    value_schema = profile_schema("age", "salary", "email")
    stored = lake.read(
        spark,
        f"message_id bigint, process_date date, {value_schema.toDDL()}, {rule_result_ddl(rules)}",
    )
    in_silver = col("layer") == lake.silver.name
    retried = (stored.limit(0) if redecoded is None else redecoded).selectExpr(
        "message_id", "true AS retried"
    )
    return stored.join(retried, "message_id", "left").select(
        "message_id",
        "layer",
        PROCESS_DATE,
        (in_silver & isnotnull("retried")).alias("released"),
        *value_schema.names,
        when(in_silver, array()).otherwise(unmet_rules(rules)).alias("failed_rules"),
    )


def report_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored report's daily totals after each stage: routing, a single-date rerun and full revalidation."""
    lake = Lake.under(new_run_folder(spark, "corrections"))
    records = read_dated_records(spark, data_dir)
    extended_rules = with_additional_roles(standard_rules(), "Administrator")

    def read_daily_totals(stage: str) -> DataFrame:
        daily = daily_row_rule_totals(lake.report.read(spark, REPORT_SCHEMA))
        return daily.select(
            lit(stage).alias("stage"),
            PROCESS_DATE,
            "rule_no",
            "total",
            "failed",
            "fail_rate",
        )

    Router(standard_rules(), lake, PROFILE_FIELDS).route(records)
    routed_totals = read_daily_totals("routed")
    rerun_date(Router(extended_rules, lake, PROFILE_FIELDS), records, RENAMED_ROLE_DATE)
    rerun_totals = read_daily_totals("rerun")
    revalidate_layers(spark, Router(with_working_age(extended_rules), lake))
    return union_all([routed_totals, rerun_totals, read_daily_totals("rejudged")])


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each invalid message was corrected by a later valid one, and the time to correction."""
    rules = standard_rules()
    messages = add_verdicts(
        read_decoded_messages(spark, data_dir, *VALIDATED_FIELDS), rules
    )
    return find_corrections(messages, "id", is_valid(rules))


def quarantine_failures_across_rule_versions(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Route records under two rule set versions, and count quarantine failures per rule across both."""
    lake = Lake.under(new_run_folder(spark, "rule-versions"))
    records = read_dated_records(spark, data_dir)
    id_rule, age_rule, _, salary_rule, email_rule = with_working_age(
        standard_rules()
    ).row_rules
    v2_rules = RuleSet.of(
        [
            email_rule,
            expect("column_values_to_not_be_null", "name"),
            id_rule,
            age_rule,
            salary_rule,
        ]
    )
    uses_v1 = col(PROCESS_DATE) < REORDERED_RULES_DATE
    for rules, batch in (
        (standard_rules().row_rules, records.where(uses_v1)),
        (v2_rules, records.where(~uses_v1)),
    ):
        # Record the rules explicitly, because routing does not record them for an empty batch.
        record_rules(spark, lake, rules)
        Router(rules, lake).route(batch)
    return failures_by_rule(spark, lake).selectExpr(
        "column_name",
        "first_version AS first_run",
        "last_version AS last_run",
        "judged",
        "failed",
    )


def _route_messages(spark: SparkSession, data_dir: str, min_batches: int = 1) -> Lake:
    run_dir = new_run_folder(spark, "upkeep")
    lake = Lake.under(run_dir)
    stream = build_profile_stream(
        build_message_source(spark, data_dir, min_batches), run_dir
    )
    route_messages(spark, STANDARD_RULE_FILE, stream, lake).awaitTermination()
    return lake
