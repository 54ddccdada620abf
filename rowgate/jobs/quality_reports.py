"""Data quality reports that validate the profiles against the standard rules and help prioritize fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowgate.jobs.inputs import VALIDATED_FIELDS, RECORDS, read_decoded_messages
from rowgate.operators import diagnostics
from rowgate.operators.scoring import NullPolicy, add_verdicts, score, status
from rowgate.plans.validation import validate
from rowgate.profiles import PROFILE_FIELDS, revised_rules, standard_rules
from rowgate.rules import RuleSet
from rowgate.session import new_run_folder
from rowgate.sources.layers import BatchTable, new_batch_key
from rowgate.sources.tables import read_table


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the full quality report for each daily load, covering row and table rules, and return its key metrics."""
    report_df = validate(
        read_table(spark, data_dir, RECORDS),
        standard_rules(),
        by=["load_date"],
        fields=PROFILE_FIELDS,
    )
    table = BatchTable(new_run_folder(spark, "daily-report"))
    table.append(report_df, new_batch_key())
    return table.read(spark, report_df.schema).select(
        "load_date", "rule_no", "kind", "total", "observed", "success"
    )


def score_under_null_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every record under each null policy to compare their effects."""
    rules = standard_rules()
    return add_verdicts(read_table(spark, data_dir, RECORDS), rules).select(
        "record_id",
        *(score(rules, policy).alias(f"score_{policy}") for policy in NullPolicy),
        status(rules, NullPolicy.FAIL).alias("status_strict"),
        status(rules, NullPolicy.SKIP).alias("status_skip"),
    )


def mostly_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each daily load with pass-rate thresholds: 100% for non-null IDs and 95% for the other row rules."""
    rules = standard_rules().row_rules
    for rule in rules:
        rules = rules.edit(rule.number, mostly=1.0 if rule.column == "id" else 0.95)
    report_df = validate(read_table(spark, data_dir, RECORDS), rules, by=["load_date"])
    return report_df.selectExpr(
        "load_date",
        "rule_no",
        "mostly",
        "total",
        "passed",
        "passed / total AS pass_share",
        "success",
    )


def daily_fail_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a rule's failure rate exceeds that of the previous week by more than five percentage points."""
    report_df = validate(
        read_table(spark, data_dir, RECORDS),
        standard_rules().row_rules,
        by=["load_date"],
    )
    return diagnostics.fail_rate_trend(report_df, "load_date", days=7, jump=5.0)


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the revised rules before deployment by counting the records per day whose status would change."""
    records_df = read_table(spark, data_dir, RECORDS)
    changes_df = diagnostics.count_status_changes(
        records_df, standard_rules(), revised_rules(), by=["load_date"]
    )
    return changes_df.withColumnRenamed("share", "day_share")


def quarantine_failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid messages by combination of failed rules to help identify common root causes."""
    rules = standard_rules()
    return diagnostics.count_failure_patterns(
        add_verdicts(read_decoded_messages(spark, data_dir, *VALIDATED_FIELDS), rules),
        rules,
    )


def top_failing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent invalid ages, roles and email addresses, with the sender count for each."""
    rules = RuleSet(
        tuple(
            rule
            for rule in standard_rules().row_rules
            if rule.column in ("age", "role", "email")
        )
    )
    top_values_df = diagnostics.top_offenders(
        read_table(spark, data_dir, RECORDS), rules, "sender", limit=10
    )
    return top_values_df.selectExpr(
        "column_name", "place", "bad_value", "row_count", "source_count AS sender_count"
    )


def sender_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sending applications by their share of valid messages, and report the rule each fails most often."""
    return diagnostics.build_source_scorecard(
        read_decoded_messages(spark, data_dir, *VALIDATED_FIELDS),
        standard_rules(),
        "sender",
    )


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each duplicate ID, distinguish matching duplicates from conflicting versions."""
    compare_cols = ["name", "age", "role", "salary", "email"]
    return diagnostics.find_conflicting_duplicates(
        read_table(spark, data_dir, RECORDS), "id", compare_cols, "load_date"
    )
