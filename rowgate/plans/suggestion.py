"""Suggest a rule set for a table based on its column statistics."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, lit, try_divide
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from rowgate.functions.columns import FLOATING_TYPES, SCALAR_TYPES, column
from rowgate.functions.statistics import distinct_at_least, hash_to_bit
from rowgate.operators import profiling
from rowgate.operators.ranges import compute_expected_range
from rowgate.rules import Rule, RuleSet
from rowgate.session import run_concurrently
from rowgate.sources.tables import create_literal_df

RULE_TYPE_OF_KIND = {
    "not_null": "expect_column_values_to_not_be_null",
    "unique": "expect_column_values_to_be_unique",
    "value_set": "expect_column_values_to_be_in_set",
    "range": "expect_column_values_to_be_between",
    "type_check": "expect_column_values_to_be_in_type_list",
    "email_format": "expect_column_values_to_match_regex",
}
KIND_OF_RULE_TYPE = {rule_type: kind for kind, rule_type in RULE_TYPE_OF_KIND.items()}

# Type names accepted by suggested type checks on numeric and string columns.
NUMBER_TYPE_NAMES = (
    "IntegerType",
    "LongType",
    "DoubleType",
    "FloatType",
    "int",
    "float",
    "int64",
    "float64",
)
TEXT_TYPE_NAMES = ("StringType", "str", "object")


@dataclass(frozen=True)
class Thresholds:
    """Thresholds that control which rules are suggested for a column. Upper bounds are exclusive."""

    max_null_share: float = 0.05
    mostly_with_nulls: float = 0.95
    max_categories: int = 20
    max_category_share: float = 0.05
    deviations: float = 3.0


def suggest_rules(
    rows: DataFrame,
    name: str | None = None,
    kinds: Collection[str] = tuple(RULE_TYPE_OF_KIND),
    thresholds: Thresholds = Thresholds(),
) -> RuleSet:
    """Profile ``rows`` and return rules of the given ``kinds`` that can be saved and run unmodified.

    All columns are summarized in a single scan. Exact distinct counts require a shuffle, so they are
    computed only where they can affect a suggestion: for null-free and low-cardinality columns.
    Value rules ignore nulls, which are covered by the not-null rules.
    """
    summaries = {
        summary.column_name: summary
        for summary in profiling.summarize_columns(rows).collect()
    }
    scalars = [
        (field, summaries[field.name])
        for field in profiling.fields_of(rows, SCALAR_TYPES)
    ]
    row_count = max((summary.row_count for summary in summaries.values()), default=0)
    unique_candidates = [field for field, summary in scalars if summary.null_count == 0]
    category_candidates = [
        field
        for field, summary in scalars
        if 0 < summary.distinct_at_least < thresholds.max_categories
    ]
    unique_columns, categories = run_concurrently(
        rows.sparkSession,
        lambda: _find_unique_columns(
            rows, unique_candidates if "unique" in kinds else [], row_count
        ),
        lambda: _collect_categories(
            rows,
            category_candidates if "value_set" in kinds else [],
            row_count,
            thresholds,
        ),
    )
    suggested_rules = (
        Rule(RULE_TYPE_OF_KIND[kind], field.name, kwargs)
        for field in rows.schema
        for kind, kwargs in _suggest_column_rules(
            field,
            summaries[field.name],
            field.name in unique_columns,
            categories[field.name],
            thresholds,
        )
        if kind in kinds
    )
    return RuleSet.of(
        suggested_rules, name or f"suggested_{dt.datetime.now(dt.UTC):%Y%m%d_%H%M%S}"
    )


def text_value_sets(
    rows: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return ``column_name``, ``value`` and ``row_count`` for each value of each categorical string column."""
    fields = profiling.fields_of(rows, StringType)
    lower_bound_exprs = (
        distinct_at_least(hash_to_bit(column(field.name))) for field in fields
    )
    row_count, *lower_bounds = rows.agg(count("*"), *lower_bound_exprs).first()
    candidates = [
        field
        for field, bound in zip(fields, lower_bounds)
        if 0 < bound < thresholds.max_categories
    ]
    return _value_sets(rows, candidates, row_count, thresholds)


def describe_suggestions(spark: SparkSession, rules: RuleSet) -> DataFrame:
    """Return a DataFrame with the column, kind and parameters of each suggested rule."""
    records = []
    for rule in rules:
        allowed = sorted(map(str, rule.kwargs.get("value_set", []))) or rule.kwargs.get(
            "type_list"
        )
        numeric_params = {
            key: rule.kwargs.get(key) for key in ("mostly", "min_value", "max_value")
        }
        kind = KIND_OF_RULE_TYPE[rule.type]
        records.append(
            {
                "column_name": rule.column,
                "kind": kind,
                **numeric_params,
                "allowed": allowed,
            }
        )
    schema = "column_name string, kind string, mostly double, min_value double, max_value double, allowed array<string>"
    return create_literal_df(spark, records, schema)


def with_suggestion_kind(report_df: DataFrame) -> DataFrame:
    """Replace ``kind`` with the suggestion kind in a validation report for suggested rules."""
    return report_df.withColumn("kind", col("rule_type")).replace(
        KIND_OF_RULE_TYPE, subset="kind"
    )


def _suggest_column_rules(
    field: StructField,
    summary: Row,
    is_unique: bool,
    categories: Sequence[str],
    thresholds: Thresholds,
) -> Iterator[tuple[str, dict[str, Any]]]:
    if (
        summary.row_count
        and summary.null_count / summary.row_count < thresholds.max_null_share
    ):
        yield "not_null", {
            "mostly": thresholds.mostly_with_nulls if summary.null_count else 1.0
        }
    if is_unique:
        yield "unique", {"mostly": 1.0, "ignore_nulls": True}
    if categories:
        allowed_values = [
            _parse_rule_value(text, field.dataType) for text in sorted(categories)
        ]
        yield "value_set", {"value_set": allowed_values, "ignore_nulls": True}
    if (summary.std_value or 0) > 0:
        low, high = compute_expected_range(
            summary.mean_value,
            summary.std_value,
            summary.min_value,
            thresholds.deviations,
        )
        yield "range", {"min_value": low, "max_value": high, "ignore_nulls": True}
    if isinstance(field.dataType, (NumericType, StringType)):
        type_names = (
            TEXT_TYPE_NAMES
            if isinstance(field.dataType, StringType)
            else NUMBER_TYPE_NAMES
        )
        yield "type_check", {"type_list": list(type_names), "ignore_nulls": True}
    if summary.semantic_type == "email":
        yield "email_format", {"regex": profiling.EMAIL_PATTERN, "ignore_nulls": True}


def _find_unique_columns(
    rows: DataFrame, fields: Sequence[StructField], row_count: int
) -> set[str]:
    if not fields or row_count < 2:
        return set()
    distinct_counts = profiling.count_distinct_values(rows, fields).collect()
    return {row.column_name for row in distinct_counts if row.unique_count == row_count}


def _collect_categories(
    rows: DataFrame,
    fields: Sequence[StructField],
    row_count: int,
    thresholds: Thresholds,
) -> dict[str, list[str]]:
    values_by_column = defaultdict(list)
    for row in (
        _value_sets(rows, fields, row_count, thresholds).collect() if fields else []
    ):
        values_by_column[row.column_name].append(row.value)
    return values_by_column


def _value_sets(
    rows: DataFrame,
    fields: Sequence[StructField],
    row_count: int,
    thresholds: Thresholds,
) -> DataFrame:
    values_df = profiling.category_values(rows, fields, thresholds.max_categories)
    distinct_ratio = try_divide("value_count", lit(row_count))
    return values_df.where(distinct_ratio < thresholds.max_category_share).drop(
        "value_count"
    )


def _parse_rule_value(text: str, data_type: DataType) -> Any:
    """Parse a string into a rule file value. Decimal and temporal values remain strings to preserve precision."""
    if isinstance(data_type, IntegralType):
        return int(text)
    if isinstance(data_type, FLOATING_TYPES):
        return float(text)
    return text == "true" if isinstance(data_type, BooleanType) else text
