"""Jobs that infer rules from data, save them, and validate data against them."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType, StringType

from rowgate.functions.columns import explode_records, columns
from rowgate.jobs.inputs import (
    BLOCKED_EMAILS,
    GRANTS,
    PAYMENTS,
    RECORDS,
    UPLOADS,
    read_decoded_messages,
    for_each_table,
)
from rowgate.operators.profiling import fields_of
from rowgate.operators.ranges import (
    apply_ranges,
    compute_clipped_ranges,
    learn_ranges,
    stack_numbers,
)
from rowgate.operators.scoring import add_verdicts, is_valid
from rowgate.plans.learning import learn_bounds, learn_distribution
from rowgate.plans.suggestion import (
    RULE_TYPE_OF_KIND,
    describe_suggestions,
    suggest_rules,
    text_value_sets,
    with_suggestion_kind,
)
from rowgate.plans.validation import judge_table, validate
from rowgate.profiles import PROFILE_FIELDS, standard_rules
from rowgate.rules import RuleSet, expect
from rowgate.session import new_run_folder
from rowgate.sources.rule_files import load_rules, save_rules
from rowgate.sources.tables import create_literal_df, read_table

DAILY_METRICS = RuleSet.named(
    rows=expect("table_row_count_to_be_between"),
    salary_mean=expect("column_mean_to_be_between", "salary", finite_only=True),
    email_share=expect("column_proportion_of_non_null_values_to_be_between", "email"),
    unique_id_share=expect("column_proportion_of_unique_values_to_be_between", "id"),
)

SALARY_BIN_EDGES = range(0, 10001, 1000)


def suggest_rule_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a full rule set for the records, save it as a rule file, and list the saved rules."""
    rules = _save_and_reload_rules(
        spark, suggest_rules(read_table(spark, data_dir, RECORDS), "records_suggested")
    )
    return describe_suggestions(spark, rules)


def suggest_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct value, however rare, of the low-cardinality string columns."""
    values_df = for_each_table(
        spark, data_dir, [UPLOADS, PAYMENTS, GRANTS, BLOCKED_EMAILS], text_value_sets
    )
    return values_df.withColumnRenamed("value", "allowed_value")


def suggested_rules_self_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the payments against their own suggested rules to find the rules that would fail immediately."""
    payments_df = read_table(spark, data_dir, PAYMENTS)
    selected_df = payments_df.select(
        *columns(
            field.name for field in fields_of(payments_df, (StringType, NumericType))
        )
    )
    suggested_rules = suggest_rules(
        selected_df,
        "payments_suggested",
        kinds=["not_null", "unique", "value_set", "range"],
    )
    report_df = with_suggestion_kind(
        validate(payments_df, _save_and_reload_rules(spark, suggested_rules))
    )
    return report_df.select(
        "column_name", "kind", "mostly", "checked", "failed", "success"
    )


def refined_range_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ranges for four numeric columns after removing outliers by iterative three-sigma clipping."""
    table_cols = {RECORDS: ["age", "salary"], PAYMENTS: ["gross", "hours_worked"]}
    records_df, payments_df = (
        stack_numbers(read_table(spark, data_dir, table), cols)
        for table, cols in table_cols.items()
    )
    ranges = compute_clipped_ranges(
        records_df.union(payments_df), [*table_cols[RECORDS], *table_cols[PAYMENTS]]
    )
    schema = "series string, cuts int, kept bigint, dropped bigint, min_value double, max_value double"
    ranges_df = create_literal_df(spark, map(asdict, ranges), schema)
    return ranges_df.withColumnsRenamed({"series": "column_name", "cuts": "rounds"})


def learned_rules_on_new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn not-null, value-set and range rules from the records, and count the messages that fail them per day."""
    records_df = read_table(spark, data_dir, RECORDS).select(*PROFILE_FIELDS)
    numeric_cols = [field.name for field in fields_of(records_df, NumericType)]
    suggested_rules = suggest_rules(
        records_df, kinds=["not_null", "value_set", "range"]
    )
    selected_rules = (
        rule
        for rule in suggested_rules
        if rule.type != RULE_TYPE_OF_KIND["value_set"]
        or rule.column not in numeric_cols
    )
    rules = _save_and_reload_rules(
        spark, RuleSet.of(selected_rules, "learned_from_records")
    )
    report_df = with_suggestion_kind(
        validate(read_decoded_messages(spark, data_dir), rules, by=["process_date"])
    )
    return report_df.select("process_date", "column_name", "kind", "checked", "failed")


def learned_ranges_per_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and save each role's expected salary range from the valid records, and check every message against it."""
    rules = standard_rules()
    valid_df = add_verdicts(read_table(spark, data_dir, RECORDS), rules).where(
        is_valid(rules)
    )
    ranges_df = learn_ranges(valid_df, col("salary"), by=["role"]).where(
        "deviation > 0"
    )
    path = new_run_folder(spark, "salary-ranges")
    ranges_df.write.parquet(path)
    messages_df = read_decoded_messages(spark, data_dir, "role", "salary").select(
        "message_id", "role", "salary"
    )
    return apply_ranges(
        messages_df,
        col("salary"),
        spark.read.schema(ranges_df.schema).parquet(path),
        by=["role"],
    )


def learned_batch_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn metric bounds from the daily loads, and flag the days whose message metrics fall outside them."""
    learned_rules = learn_bounds(
        read_table(spark, data_dir, RECORDS), DAILY_METRICS, by=["load_date"]
    )
    rules = _save_and_reload_rules(spark, learned_rules)
    messages_df = read_decoded_messages(spark, data_dir, "id", "salary", "email")
    results_df = judge_table(messages_df, rules, by=["process_date"], one_scan=True)
    metrics = (
        {
            "metric": "row_count" if rule.column is None else rule.label,
            "observed": col(f"{rule.label}.observed"),
            "min_value": lit(rule.kwargs.get("min_value")).cast("double"),
            "max_value": lit(rule.kwargs.get("max_value")).cast("double"),
            "success": rule.kwargs.get("max_value") is not None
            and col(f"{rule.label}.success"),
        }
        for rule in rules
    )
    return results_df.select("process_date", explode_records(metrics))


def salary_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure salary distribution drift in each day's messages, using the stored records as the baseline."""
    drift_rule = learn_distribution(
        read_table(spark, data_dir, RECORDS), "salary", SALARY_BIN_EDGES, threshold=0.1
    )
    results_df = judge_table(
        read_decoded_messages(spark, data_dir, "salary"),
        RuleSet.named(drift=drift_rule),
        by=["process_date"],
    )
    return results_df.selectExpr(
        "process_date",
        "drift.value_count",
        "drift.observed AS divergence",
        "drift.success",
    )


def _save_and_reload_rules(spark: SparkSession, rules: RuleSet) -> RuleSet:
    """Round-trip ``rules`` through a rule file so the job uses exactly what a later run would load."""
    path = f"{new_run_folder(spark, 'rules')}/{rules.name}.yaml"
    save_rules(spark, rules, path)
    return load_rules(spark, path)
