"""Compare a column's distinct values with a reference set, where both may be as large as the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, expr, lit

from rowgate.functions.columns import column, columns, build_struct
from rowgate.operators.binding import BoundRule, Tables
from rowgate.rules import Rule, RuleError

# The kinds of set difference that violate each distinct-value rule.
_VIOLATION_KINDS = {
    "expect_column_distinct_values_to_be_in_set": ["unexpected"],
    "expect_column_distinct_values_to_contain_set": ["missing"],
    "expect_column_distinct_values_to_equal_set": ["unexpected", "missing"],
}


def count_overlap(
    df: DataFrame,
    key: Column,
    reference_df: DataFrame,
    output_name: str,
    by: Sequence[str] = (),
    *,
    with_null: bool = True,
) -> tuple[DataFrame, Column]:
    """Count each group's distinct values (``actual``) and those also in ``reference_df`` (``common``).

    Returns a DataFrame with the counts in the struct ``output_name``, and the size of the reference set
    as a column that resolves against that DataFrame. Reference values must not be null.
    Both sides are deduplicated before they are compared, so a hot key contributes one row per task.
    """
    actual_df = df.select(*columns(by), key.alias("_value"))
    if not with_null:
        actual_df = actual_df.where("_value IS NOT NULL")
    if by:
        expected_df = reference_df.toDF("_member").distinct()
        joined_df = actual_df.distinct().join(
            expected_df, col("_value") == col("_member"), "left"
        )
        counts = build_struct(actual=count("*"), common=count("_member"))
        return (
            joined_df.groupBy(*columns(by)).agg(counts.alias(output_name)),
            expected_df.agg(count("_member")).scalar(),
        )

    # Without grouping keys no join is needed: the deduplication shuffle co-locates equal values from both sides.
    union_df = actual_df.withColumn("is_actual", lit(True)).union(
        reference_df.withColumn("is_actual", lit(False))
    )
    membership_df = union_df.groupBy("_value").agg(
        expr("max(is_actual) AS actual"), expr("max(NOT is_actual) AS expected")
    )
    in_both = col("actual") & col("expected")
    counts = build_struct(
        actual=count_if("actual"),
        common=count_if(in_both),
        expected=count_if("expected"),
    )
    return membership_df.agg(counts.alias(output_name)), col(f"{output_name}.expected")


def find_violating_values(
    df: DataFrame, rule: Rule, time_column: str, tables: Tables | None = None
) -> DataFrame:
    """Return each ``value`` that violates a distinct-value rule, with its ``kind`` (unexpected or missing).

    Includes the value's ``row_count`` and its earliest and latest ``time_column`` as ``first_seen`` and
    ``last_seen``. The two sets are compared in a single shuffle, after map-side partial aggregation.
    """
    if rule.type not in _VIOLATION_KINDS:
        raise RuleError(f"{rule.type!r} is not a rule about a column's distinct values")
    bound_rule = BoundRule(rule, df.schema, tables)
    operand = bound_rule.operand()
    if bound_rule.has("value_set_from"):
        (key,), reference_df = bound_rule.stored_members(operand)
    else:
        key = operand.value
        reference_df = df.sparkSession.range(1).select(
            explode(array(*bound_rule.members(operand)))
        )
    actual_df = df.select(
        key.alias("value"), column(time_column).alias("seen"), lit(1).alias("rows")
    )
    union_df = actual_df.unionByName(
        reference_df.toDF("value").withColumn("rows", lit(0)), allowMissingColumns=True
    )
    if bound_rule.flag("ignore_nulls"):
        union_df = union_df.where("value IS NOT NULL")
    comparison_df = union_df.groupBy("value").agg(
        expr(
            "CASE WHEN max(rows) = 0 THEN 'missing' WHEN min(rows) = 1 THEN 'unexpected' END AS kind"
        ),
        F.sum("rows").alias("row_count"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )
    return comparison_df.where(col("kind").isin(_VIOLATION_KINDS[rule.type]))
