"""Batch jobs that route stored tables to the silver and quarantine layers and maintain those layers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
)

from rowgate.jobs.inputs import RECORDS, UPLOADS, read_dated_records
from rowgate.operators.decoding import ORIGINAL, cast_text_columns
from rowgate.operators.scoring import unmet_rules
from rowgate.plans.maintenance import (
    MOVEMENT,
    count_layers,
    revalidate_layers,
    rerun_date,
    show_layer,
)
from rowgate.plans.routing import Router, route_table
from rowgate.profiles import (
    PROFILE_FIELDS,
    STANDARD_RULE_FILE,
    profile_schema,
    revised_rules,
    standard_rules,
    with_additional_roles,
    with_renamed_role,
)
from rowgate.rules import RuleSet
from rowgate.session import new_run_folder
from rowgate.sources.layers import Lake, Layer, new_batch_key, read_layers
from rowgate.sources.tables import read_table

BACKFILL_DATE = dt.date(2025, 3, 1)

# Date of the load in which the Admin role was spelled Administrator.
RENAMED_ROLE_DATE = dt.date(2025, 2, 19)


def batch_validate_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored records using the same rule file as the stream, and return both layers."""
    lake = Lake.under(new_run_folder(spark, "backfill"))
    route_table(
        read_table(spark, data_dir, RECORDS),
        STANDARD_RULE_FILE,
        lake,
        BACKFILL_DATE,
        fields=PROFILE_FIELDS,
    )
    return read_routed_profiles(spark, lake, "record_id")


def text_uploads_validate_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and route the all-string uploads. Quarantined rows keep their file name and raw values."""
    rules = standard_rules()
    lake = Lake.under(new_run_folder(spark, "uploads"))
    uploads_df = cast_text_columns(
        read_table(spark, data_dir, UPLOADS), profile_schema()
    )
    router = Router(rules, lake, PROFILE_FIELDS, quarantine_only=[ORIGINAL])
    router.route(uploads_df.withColumn("process_date", lit(BACKFILL_DATE)))
    routed_df = lake.read(
        spark, f"line_id bigint, age int, salary double, {rule_result_ddl(rules)}"
    )
    failed_rules = when(col("layer") == lake.silver.name, array()).otherwise(
        unmet_rules(rules)
    )
    return routed_df.select(
        "line_id", "layer", "age", "salary", failed_rules.alias("failed_rules")
    )


def layer_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the records, then read each layer from storage to print its schema and first rows and count rows and IDs."""
    lake = _route_records(spark, data_dir, "read-back")
    for layer in lake.layers:
        show_layer(spark, layer)
    return count_layers(spark, lake.layers, profile_schema()["id"]).withColumnRenamed(
        "distinct_keys", "distinct_ids"
    )


def table_rule_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily loads that pass the table rules, hold the valid rows of the rest, and count rows per layer."""
    run_folder = new_run_folder(spark, "gate")
    lake = Lake.under(run_folder)
    holding = Layer(f"{run_folder}/holding", "held")
    router = Router(standard_rules(), lake, PROFILE_FIELDS)
    results_df = router.route_through_gate(read_dated_records(spark, data_dir), holding)
    daily_results_df = results_df.groupBy("process_date").agg(
        expr("bool_and(success) FILTER (WHERE column_name = 'salary') AS mean_ok"),
        expr("bool_and(success) FILTER (WHERE column_name = 'role') AS roles_ok"),
    )
    counts_df = _count_rows_per_layer(spark, lake, holding)
    return daily_results_df.join(counts_df, "process_date").withColumnRenamed(
        "process_date", "load_date"
    )


def release_held_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release a daily load held because of a renamed role by rerunning the quality gate with corrected rules."""
    run_folder = new_run_folder(spark, "release")
    records_df = read_dated_records(spark, data_dir)
    lake = Lake.under(run_folder)
    holding = Layer(f"{run_folder}/holding", "held")
    batch_key = new_batch_key()
    Router(standard_rules(), lake, PROFILE_FIELDS).route_through_gate(
        records_df, holding, batch_key
    )
    corrected_router = Router(
        with_renamed_role(standard_rules(), "Admin", "Administrator"),
        lake,
        PROFILE_FIELDS,
    )
    corrected_router.route_through_gate(
        records_df.where(col("process_date") == RENAMED_ROLE_DATE), holding, batch_key
    )
    return _count_rows_per_layer(spark, lake, holding)


def rerun_one_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess one day with a corrected role rule, twice to demonstrate idempotency, and count rows per layer."""
    lake = _route_records(spark, data_dir, "rerun")
    corrected_router = Router(
        with_additional_roles(standard_rules(), "Administrator"), lake, PROFILE_FIELDS
    )
    records_df = read_dated_records(spark, data_dir)
    for _ in range(2):
        rerun_date(corrected_router, records_df, RENAMED_ROLE_DATE)
    return daily_layer_counts(spark, lake, "record_id", "record_count")


def rejudge_layers_after_rule_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route with the standard rules, revalidate with the revised rules, and return each record's layer and movement."""
    lake = _route_records(spark, data_dir, "rejudge")
    revised_router = Router(revised_rules(), lake)
    revalidated_df = revalidate_layers(spark, revised_router)
    if revalidate_layers(spark, revised_router) is not None:
        raise RuntimeError("the layers changed again under the same rules")

    routed_df = lake.read(spark, "record_id bigint, process_date date").select(
        "record_id", "layer", "process_date"
    )
    if revalidated_df is None:
        return routed_df.withColumn(MOVEMENT, lit("kept"))
    moved_df = revalidated_df.where(col(MOVEMENT) != "kept").select(
        "record_id", MOVEMENT
    )
    return routed_df.join(moved_df, "record_id", "left").fillna("kept", subset=MOVEMENT)


def read_routed_profiles(spark: SparkSession, lake: Lake, key: str) -> DataFrame:
    """Read the profiles from both layers, including the standard rule results for quarantined rows."""
    validated_ddl = f"{profile_schema().toDDL()}, {rule_result_ddl(standard_rules())}, score double, status string"
    routed_df = lake.read(spark, f"{key} bigint, process_date date, {validated_ddl}")
    return routed_df.select(key, "layer", *routed_df.drop(key, "layer").columns)


def daily_layer_counts(
    spark: SparkSession, lake: Lake, key: str, distinct_name: str
) -> DataFrame:
    """Count rows and distinct keys per layer and date. The counts differ only if duplicates were written."""
    routed_df = lake.read(spark, f"{key} bigint, process_date date")
    count_exprs = count("*").alias("row_count"), count_distinct(key).alias(
        distinct_name
    )
    return routed_df.groupBy("layer", "process_date").agg(*count_exprs)


def rule_result_ddl(rules: RuleSet) -> str:
    return ", ".join(f"{label} boolean" for label in rules.row_rules.labels)


def _count_rows_per_layer(spark: SparkSession, lake: Lake, holding: Layer) -> DataFrame:
    layers = [lake.silver, holding, lake.quarantine]
    count_exprs = (
        count_if(col("layer") == layer.name).alias(f"{layer.name}_rows")
        for layer in layers
    )
    return (
        read_layers(spark, layers, "process_date date")
        .groupBy("process_date")
        .agg(*count_exprs)
    )


def _route_records(spark: SparkSession, data_dir: str, purpose: str) -> Lake:
    lake = Lake.under(new_run_folder(spark, purpose))
    Router(standard_rules(), lake, PROFILE_FIELDS).route(
        read_dated_records(spark, data_dir)
    )
    return lake
