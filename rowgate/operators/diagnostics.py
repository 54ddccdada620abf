"""Analyze validation failures, their sources, and the impact of rule changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    isnotnull,
    lit,
    try_divide,
    unix_date,
    when,
)

from rowgate.functions.columns import explode_records, column, columns, quoted
from rowgate.functions.predicates import null_as_false
from rowgate.operators import scoring
from rowgate.operators.binding import BoundRule, Tables
from rowgate.operators.frequencies import top_n_per_group
from rowgate.operators.lookup import left_join_lookup
from rowgate.rules import RuleSet
from rowgate.session import get_shared_folder

_RANK_BANDS = 1024


def count_failure_patterns(verdicts_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Count invalid rows by their combination of verdicts, encoded as T, F and N (undecided).

    ``verdicts_df`` must contain the verdict columns, as a quarantine layer does.
    """
    labels = rules.row_rules.labels
    patterns_df = (
        verdicts_df.groupBy(*columns(labels)).count().where(~scoring.is_valid(rules))
    )
    verdict_codes = (
        f"CASE {quoted(label)} WHEN true THEN 'T' WHEN false THEN 'F' ELSE 'N' END"
        for label in labels
    )
    return patterns_df.select(
        expr(f"concat({', '.join(verdict_codes)}) AS verdicts"),
        col("count").alias("row_count"),
        (col("count") / patterns_df.agg(F.sum("count")).scalar()).alias(
            "quarantine_share"
        ),
        scoring.score(rules).alias(scoring.SCORE),
    )


def rejection_funnel(verdicts: scoring.Verdicts) -> DataFrame:
    """Count rejections per rule to identify redundant rules and those that reject the most rows.

    Per ``rule_name``, ``rejected_first`` counts rows that pass all earlier rules but not this one,
    and ``rejected_alone`` counts rows that would be valid without it. Rules are taken in rule set order.
    """
    labels = verdicts.rules.labels
    ordered_rules = RuleSet.of(
        replace(rule, name=rule.label) for rule in verdicts.rules
    )
    summary_df = replace(verdicts, rules=ordered_rules).tallied()
    rejections_df = summary_df.selectExpr(
        "coalesce(first_failed, -1) AS place", "failed + undecided AS unmet"
    )
    # Add a zero-count placeholder per rule so rules with no rejections still appear in the result.
    placeholders_df = summary_df.sparkSession.range(
        len(labels), numPartitions=1
    ).selectExpr("int(id) AS place", "0 AS unmet")
    counts_df = (
        rejections_df.union(placeholders_df)
        .groupBy("place")
        .agg(
            expr("count_if(unmet > 0) AS rejected_first"),
            expr("count_if(unmet = 1) AS rejected_alone"),
        )
    )
    # Explode drops valid rows, which have no rule name. A filter would be pushed down and evaluate the rules twice.
    rule_name = explode(
        array_compact(array(get(lit(labels).cast("array<string>"), "place")))
    )
    return counts_df.select(
        rule_name.alias("rule_name"), "rejected_first", "rejected_alone"
    )


def top_offenders(
    df: DataFrame,
    rules: RuleSet,
    source_column: str,
    limit: int = 10,
    tables: Tables | None = None,
) -> DataFrame:
    """Return the ``limit`` most frequent non-null failing values per row rule, with their distinct source counts."""
    violations = (
        {
            "rule_no": rule.number,
            "column_name": rule.tested_column,
            "bad_value": when(
                ~column(rule.label), BoundRule(rule, df.schema).operand().as_text()
            ),
        }
        for rule in rules.row_rules
    )
    counts_df = (
        scoring.add_verdicts(df, rules, tables)
        .select(column(source_column).alias("source"), explode_records(violations))
        .where("bad_value IS NOT NULL")
        .groupBy("rule_no", "column_name", "bad_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("source").alias("source_count"),
        )
    )
    return top_n_per_group(
        counts_df, ["rule_no"], [desc("row_count"), asc("bad_value")], limit
    )


def build_source_scorecard(
    df: DataFrame, rules: RuleSet, source_column: str, tables: Tables | None = None
) -> DataFrame:
    """Return each source's total and valid row counts, pass rate, most-failed rule and pass rate rank (``place``)."""
    failures_sql = ", ".join(
        f"named_struct('failed', -count_if({quoted(rule.label)} IS NOT TRUE), 'rule_no', {rule.number})"
        for rule in rules.row_rules
    )
    # The null sentinel sorts first among zero-failure entries, so a source with no failures has no worst rule.
    worst_rule_sql = f"array_min(array_append(array({failures_sql}), named_struct('failed', 0L, 'rule_no', int(NULL)))).rule_no"
    valid_count = count_if(scoring.is_valid(rules))
    totals_df = (
        scoring.add_verdicts(df, rules, tables)
        .groupBy(column(source_column))
        .agg(
            count("*").alias("total"),
            valid_count.alias("valid_rows"),
            (valid_count / count("*")).alias("valid_share"),
            expr(worst_rule_sql).alias("worst_rule"),
        )
    )
    get_shared_folder(df.sparkSession)
    # Ranking reads the totals several times, so checkpoint them to avoid rescanning ``df``.
    return _with_rank(totals_df.checkpoint(), "valid_share")


def fail_rate_trend(
    report_df: DataFrame, date_column: str, days: int = 7, jump: float = 5.0
) -> DataFrame:
    """Flag row rules whose daily fail rate is over ``jump`` percentage points above that of the preceding ``days``.

    ``report_df`` has one row per date and rule, so each window partition is bounded by the number of dates.
    """
    lookback = (
        Window.partitionBy("rule_no")
        .orderBy(unix_date(column(date_column)))
        .rangeBetween(-days, -1)
    )
    rates_df = report_df.select(
        column(date_column),
        "rule_no",
        try_divide(100 * col("failed"), "checked").alias("fail_rate"),
        try_divide(
            100 * F.sum("failed").over(lookback), F.sum("checked").over(lookback)
        ).alias("baseline_rate"),
    )
    return rates_df.withColumn(
        "alert", null_as_false(col("fail_rate") - col("baseline_rate") > jump)
    )


def count_status_changes(
    df: DataFrame,
    old_rules: RuleSet,
    new_rules: RuleSet,
    by: Sequence[str] = (),
    tables: Tables | None = None,
) -> DataFrame:
    """Count the rows of each group by ``old_status`` and ``new_status``, with their ``share`` of the group."""
    old, new = (
        RuleSet(
            tuple(
                replace(rule, name=f"_{prefix}_{rule.label}")
                for rule in rules.row_rules
            ),
            rules.name,
        )
        for prefix, rules in (("old", old_rules), ("new", new_rules))
    )
    verdicts_df = scoring.add_verdicts(
        df, RuleSet(old.rules + new.rules, new.name), tables
    )
    statuses = scoring.status(old).alias("old_status"), scoring.status(new).alias(
        "new_status"
    )
    counts_df = verdicts_df.groupBy(*columns(by), *statuses).agg(
        count("*").alias("row_count")
    )
    # Each window partition has at most four rows after aggregation.
    return counts_df.withColumn(
        "share",
        col("row_count") / F.sum("row_count").over(Window.partitionBy(*columns(by))),
    )


def find_conflicting_duplicates(
    df: DataFrame, key: str, compare_columns: Sequence[str], date_column: str
) -> DataFrame:
    """For each duplicated non-null ``key``, count its versions and list the ``compare_columns`` that differ.

    A column differs if its min and max differ, or if it is null in only some versions. This uses
    constant aggregation state per key, so heavily skewed keys need no special handling.
    """
    date_col = column(date_column)
    versions_df = (
        df.where(isnotnull(column(key)))
        .groupBy(*columns([key, *compare_columns]))
        .agg(
            count("*").alias("_rows"),
            F.min(date_col).alias("_first"),
            F.max(date_col).alias("_last"),
        )
    )
    differing_fields = [
        when(
            (F.min(value) != F.max(value)) | count(value).between(1, count("*") - 1),
            name,
        )
        for name, value in zip(compare_columns, columns(compare_columns))
    ]
    key_summary_df = versions_df.groupBy(column(key)).agg(
        F.sum("_rows").alias("row_count"),
        count("*").alias("version_count"),
        array_compact(array(*differing_fields)).alias("differing_fields"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
    )
    return key_summary_df.where("row_count > 1")


def _with_rank(df: DataFrame, ratio_column: str) -> DataFrame:
    """Add ``place``, the descending rank by ``ratio_column`` (0 to 1). Ties share a rank and leave gaps.

    Ranks within fixed-width buckets, offset by the row count of higher buckets, to avoid a single-partition sort.
    """
    counts_df = (
        df.groupBy(ratio_column)
        .count()
        .withColumn("band", floor(col(ratio_column) * _RANK_BANDS))
    )
    bucket_sizes_df = counts_df.groupBy("band").agg(F.sum("count").alias("count"))
    offsets_df = bucket_sizes_df.selectExpr(
        "band", "sum(count) OVER (ORDER BY band DESC) - count AS in_higher_bands"
    )
    local_offset = (
        f"sum(count) OVER (PARTITION BY band ORDER BY {ratio_column} DESC) - count"
    )
    ranks_df = counts_df.join(broadcast(offsets_df), "band").selectExpr(
        ratio_column, f"int(1 + in_higher_bands + {local_offset}) AS place"
    )
    return left_join_lookup(df, [col(ratio_column)], ranks_df)
