"""Table-level rules. Each produces one finding per table, or per group of rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    avg,
    bit_or,
    coalesce,
    count,
    count_if,
    equal_null,
    get,
    getbit,
    isnotnull,
    least,
    lit,
    negative,
    percentile_approx,
    size,
    sort_array,
    try_divide,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    NumericType,
    StructField,
    StructType,
)

from rowgate.functions import statistics
from rowgate.functions.columns import is_number, build_struct
from rowgate.functions.predicates import all_of, null_as_false, is_in_set, is_in_range
from rowgate.operators.binding import (
    BoundRule,
    Operand,
    Tables,
    find_operand,
    rule_faults,
)
from rowgate.operators.measures import Measures
from rowgate.rules import KNOWN_KINDS, TABLE, Rule, RuleError, UnknownRuleType

# Rule defaults: the sort column for monotonicity checks and the relative error for approximate quantiles.
DEFAULT_ORDER_COLUMN = "transaction_date"
DEFAULT_RANK_ERROR = 0.05

_FLAGS_PER_WORD = 63


@dataclass(frozen=True)
class Finding:
    """The result of a table rule: a success flag, the observed metric and supporting details."""

    success: Column
    observed: Column | None = None
    evidence: Mapping[str, Column] = field(default_factory=dict)

    @property
    def decided(self) -> Column:
        """The success flag, with null (an undefined statistic) treated as a failure."""
        return null_as_false(self.success)

    @property
    def observed_number(self) -> Column:
        return lit(self.observed).cast("double")

    def as_struct(self) -> Column:
        return build_struct(
            success=self.decided, observed=self.observed_number, **self.evidence
        )


@dataclass(frozen=True)
class TableContext:
    """Inputs to a table rule: aggregate metrics and the column names that schema rules check."""

    measures: Measures
    fields: Sequence[str]


TableRule = Callable[[BoundRule, TableContext], Finding]

TABLE_RULES: dict[str, TableRule] = {}


def evaluate_table_rule(
    rule: Rule, table: TableContext, schema: StructType, tables: Tables | None = None
) -> Finding:
    if rule.type not in TABLE_RULES:
        raise UnknownRuleType(f"unknown table rule type {rule.type!r}")
    with rule_faults():
        return TABLE_RULES[rule.type](BoundRule(rule, schema, tables), table)


def table_rule(name: str) -> Callable[[TableRule], TableRule]:
    """Return a decorator that registers a table rule type under ``name``."""

    def register(rule_fn: TableRule) -> TableRule:
        TABLE_RULES[name], KNOWN_KINDS[name] = rule_fn, TABLE
        return rule_fn

    return register


# Row count and schema


@table_rule("expect_table_row_count_to_equal")
def _row_count_equal(rule: BoundRule, table: TableContext) -> Finding:
    return Finding(
        table.measures.row_count == float(rule.number("value")),
        table.measures.row_count,
    )


@table_rule("expect_table_row_count_to_be_between")
def _row_count_between(rule: BoundRule, table: TableContext) -> Finding:
    return _check_bounds(rule, table.measures.row_count)


@table_rule("expect_table_row_count_to_equal_other_table")
def _row_count_equal_other_table(rule: BoundRule, table: TableContext) -> Finding:
    other_count = rule.table("other_table_name").agg(count("*")).scalar()
    return Finding(
        table.measures.row_count == other_count,
        table.measures.row_count,
        {"other_count": other_count},
    )


@table_rule("expect_column_to_exist")
def _column_exists(rule: BoundRule, table: TableContext) -> Finding:
    if rule.rule.tested_column is None:
        raise RuleError("the rule names no column")
    return _schema_finding(
        table, find_operand(rule.schema, rule.rule.tested_column) is not None
    )


@table_rule("expect_table_column_count_to_equal")
def _column_count_equal(rule: BoundRule, table: TableContext) -> Finding:
    return _schema_finding(table, len(table.fields) == rule.number("value"))


@table_rule("expect_table_column_count_to_be_between")
def _column_count_between(rule: BoundRule, table: TableContext) -> Finding:
    return _schema_finding(table, rule.in_bounds(lit(len(table.fields)), IntegerType()))


@table_rule("expect_table_columns_to_match_ordered_list")
def _columns_in_order(rule: BoundRule, table: TableContext) -> Finding:
    return _schema_finding(table, list(table.fields) == _expected_columns(rule))


@table_rule("expect_table_columns_to_match_set")
def _column_set(rule: BoundRule, table: TableContext) -> Finding:
    actual = set(table.fields)
    expected = set(_expected_columns(rule))
    return _schema_finding(
        table,
        actual == expected if rule.flag("exact_match", True) else actual >= expected,
    )


def _expected_columns(rule: BoundRule) -> list[str]:
    return rule.texts("column_set" if rule.has("column_set") else "column_list")


def _schema_finding(table: TableContext, success: Column | bool) -> Finding:
    return Finding(
        lit(success), lit(len(table.fields)), {"columns": lit(list(table.fields))}
    )


# Column statistics


@table_rule("expect_column_min_to_be_between")
def _minimum(rule: BoundRule, table: TableContext) -> Finding:
    return _extreme(rule, table, F.min)


@table_rule("expect_column_max_to_be_between")
def _maximum(rule: BoundRule, table: TableContext) -> Finding:
    return _extreme(rule, table, F.max)


def _extreme(
    rule: BoundRule, table: TableContext, agg_fn: Callable[[Column], Column]
) -> Finding:
    operand = rule.operand().scalar()
    extreme = table.measures.aggregate(agg_fn(operand.value))
    success = rule.in_bounds(extreme, operand.type)
    if isinstance(operand.type, NumericType):
        return Finding(success, extreme)
    return Finding(success, evidence={"value": extreme})


@table_rule("expect_column_mean_to_be_between")
def _mean(rule: BoundRule, table: TableContext) -> Finding:
    operand = rule.operand().number()
    if rule.flag("finite_only"):
        return _check_bounds(
            rule,
            table.measures.aggregate(avg(statistics.finite_or_null(operand.value))),
        )
    return _check_bounds(
        rule, table.measures.aggregate(statistics.mean(operand.value, operand.type))
    )


@table_rule("expect_column_sum_to_be_between")
def _sum(rule: BoundRule, table: TableContext) -> Finding:
    operand = rule.operand().number()
    return _check_bounds(
        rule, table.measures.aggregate(statistics.total(operand.value, operand.type))
    )


@table_rule("expect_column_stdev_to_be_between")
def _stddev(rule: BoundRule, table: TableContext) -> Finding:
    return _check_bounds(
        rule,
        table.measures.aggregate(statistics.deviation(rule.operand().number().value)),
    )


@table_rule("expect_column_median_to_be_between")
def _median(rule: BoundRule, table: TableContext) -> Finding:
    operand = rule.operand().number()
    lower, upper, value_count = table.measures.quantile(operand, 0.5)
    median = when(lower == upper, lower).otherwise(lower / 2 + upper / 2)
    return _check_bounds(rule, median, value_count=value_count)


@table_rule("expect_column_quantile_values_to_be_between")
def _quantiles(rule: BoundRule, table: TableContext) -> Finding:
    """Check that each quantile is within its range. A ``relative_error`` of 0 computes exact quantiles."""
    operand = rule.operand().number()
    spec = rule.section("quantile_ranges")
    quantiles = spec.items("quantiles", [0.5])
    ranges = spec.items("value_ranges")
    if not quantiles or not all(
        is_number(quantile) and 0 <= quantile <= 1 for quantile in quantiles
    ):
        raise RuleError("quantiles must be one or more numbers from 0 to 1")
    if len(ranges) != len(quantiles):
        raise RuleError(
            f"{len(quantiles)} quantile(s) need as many ranges, not {len(ranges)}"
        )
    range_bounds = [_range_literals(value_range) for value_range in ranges]

    relative_error = rule.share("relative_error", DEFAULT_RANK_ERROR)
    if relative_error == 0:
        values, _, (value_count, *_) = zip(
            *(table.measures.quantile(operand, quantile) for quantile in quantiles)
        )
    else:
        # Merging sketches from many tasks adds error, so use a much higher accuracy than requested.
        accuracy = min(math.ceil(20 / relative_error), 2**31 - 1)
        sketch = percentile_approx(
            statistics.not_nan(operand.value), list(map(float, quantiles)), accuracy
        )
        estimates = table.measures.aggregate(sketch)
        values = [get(estimates, index) for index in range(len(quantiles))]
        value_count = table.measures.count(count(statistics.not_nan(operand.value)))

    range_checks = [
        null_as_false(is_in_range(value, *bounds))
        for value, bounds in zip(values, range_bounds)
    ]
    quantile_results = [
        build_struct(quantile=float(quantile), observed=value, in_range=in_range)
        for quantile, value, in_range in zip(quantiles, values, range_checks)
    ]
    evidence = {"value_count": value_count, "quantiles": array(*quantile_results)}
    return Finding(
        all_of(range_checks), values[0] if len(values) == 1 else None, evidence
    )


def _range_literals(pair: object) -> list[Column | None]:
    if (
        not isinstance(pair, (list, tuple))
        or len(pair) != 2
        or not all(end is None or is_number(end) for end in pair)
    ):
        raise RuleError(f"a value range must be two numbers, not {pair!r}")
    return [None if end is None else lit(float(end)) for end in pair]


# Completeness and uniqueness


@table_rule("expect_column_proportion_of_non_null_values_to_be_between")
def _non_null_proportion(rule: BoundRule, table: TableContext) -> Finding:
    non_null_count = table.measures.count(count(rule.operand().value))
    return _check_bounds(
        rule,
        try_divide(non_null_count, table.measures.row_count),
        non_null=non_null_count,
    )


@table_rule("expect_column_unique_value_count_to_be_between")
def _distinct_count(rule: BoundRule, table: TableContext) -> Finding:
    n_distinct = _count_distinct(rule, table)
    return _check_bounds(rule, n_distinct, distinct_count=n_distinct)


@table_rule("expect_column_proportion_of_unique_values_to_be_between")
def _distinct_proportion(rule: BoundRule, table: TableContext) -> Finding:
    """Check the ratio of distinct non-null values to total rows. Nulls lower the ratio."""
    n_distinct = _count_distinct(rule, table)
    n_rows = table.measures.row_count
    return _check_bounds(
        rule, try_divide(least(n_distinct, n_rows), n_rows), distinct_count=n_distinct
    )


def _count_distinct(rule: BoundRule, table: TableContext) -> Column:
    operand = rule.operand().comparable()
    if rule.flag("approximate"):
        return table.measures.count(statistics.distinct_estimate(operand.value))
    return table.measures.distinct_count(operand)


@table_rule("expect_compound_columns_to_be_unique")
def _compound_unique(rule: BoundRule, table: TableContext) -> Finding:
    """Check that the columns form a unique composite key, using null-safe equality."""
    key_parts = [operand.comparable() for operand in rule.operands("column_list")]
    composite_key = Operand(
        repr([part.name for part in key_parts]),
        build_struct(**{f"part_{i}": part.value for i, part in enumerate(key_parts)}),
        StructType(
            [StructField(f"part_{i}", part.type) for i, part in enumerate(key_parts)]
        ),
    )
    n_distinct = table.measures.distinct_count(composite_key)
    return Finding(
        n_distinct == table.measures.row_count,
        n_distinct,
        {"distinct_count": n_distinct},
    )


# Value sets. Null counts as a regular value unless the rule sets ``ignore_nulls``.


@table_rule("expect_column_distinct_values_to_be_in_set")
def _values_in_set(rule: BoundRule, table: TableContext) -> Finding:
    evidence = _compare_with_stored_set(rule, table) or _unexpected_values(rule, table)
    return Finding(
        evidence["unexpected_count"] == 0, evidence["unexpected_count"], evidence
    )


@table_rule("expect_column_distinct_values_to_contain_set")
def _values_contain_set(rule: BoundRule, table: TableContext) -> Finding:
    """Check that every expected value is present. The observed metric is the number of expected values found."""
    evidence = _compare_with_stored_set(rule, table) or _missing_values(rule, table)
    return Finding(
        evidence["missing_count"] == 0,
        evidence["expected_count"] - evidence["missing_count"],
        evidence,
    )


@table_rule("expect_column_distinct_values_to_equal_set")
def _values_equal_set(rule: BoundRule, table: TableContext) -> Finding:
    evidence = _compare_with_stored_set(rule, table) or {
        **_unexpected_values(rule, table),
        **_missing_values(rule, table),
    }
    mismatch_count = evidence["unexpected_count"] + evidence["missing_count"]
    return Finding(mismatch_count == 0, mismatch_count, evidence)


@table_rule("expect_column_most_common_value_to_be_in_set")
def _most_common(rule: BoundRule, table: TableContext) -> Finding:
    """Check that the mode is in the value set. Ties are broken by ascending value, nulls first."""
    operand = rule.operand().scalar()
    value, occurrences = _counted_values(rule, operand, table)
    ranked = when(
        isnotnull(occurrences), build_struct(rank=negative(occurrences), value=value)
    )
    top = table.measures.over_values(F.min(ranked))
    top_value = top["value"]
    top_count = negative(top["rank"])
    success = isnotnull(top) & _is_in_value_set(rule, operand, top_value)
    return Finding(success, top_count, {"top_value": top_value, "top_count": top_count})


def _counted_values(
    rule: BoundRule, operand: Operand, table: TableContext
) -> tuple[Column, Column]:
    value, occurrences = table.measures.values_of(operand)
    return value, (
        when(isnotnull(value), occurrences)
        if rule.flag("ignore_nulls")
        else occurrences
    )


def _is_in_value_set(rule: BoundRule, operand: Operand, value: Column) -> Column:
    value_set = rule.items("value_set", [])
    is_member = is_in_set(
        value, [operand.literal(item) for item in value_set if item is not None]
    )
    return coalesce(is_member, lit(None in value_set))


def _unexpected_values(rule: BoundRule, table: TableContext) -> dict[str, Column]:
    operand = rule.operand().scalar()
    value, occurrences = _counted_values(rule, operand, table)
    unexpected_count = table.measures.over_values(
        count(when(~_is_in_value_set(rule, operand, value), occurrences))
    )
    return {"unexpected_count": coalesce(unexpected_count, lit(0))}


def _missing_values(rule: BoundRule, table: TableContext) -> dict[str, Column]:
    """Find the expected values that are missing from the column.

    Only expected values are tracked, as part of the shared scan, so the column's values are never shuffled.
    """
    operand = rule.operand().scalar()
    value_set = [
        item
        for item in rule.items("value_set", [])
        if item is not None or not rule.flag("ignore_nulls")
    ]
    literals = [operand.literal(item) for item in value_set]
    expected = array(*literals)
    # Assign one bit per expected value, set if any row matches it.
    bitmasks = [
        reduce(
            Column.bitwiseOR,
            (
                equal_null(operand.value, x).cast("bigint") * 2**i
                for i, x in enumerate(chunk)
            ),
        )
        for chunk in batched(literals, _FLAGS_PER_WORD)
    ]
    seen = array(
        *(table.measures.aggregate(bit_or(bitmask)) for bitmask in bitmasks)
    ).cast("array<bigint>")
    found = F.filter(
        expected,
        lambda _, i: getbit(
            get(seen, (i / _FLAGS_PER_WORD).cast("int")), i % _FLAGS_PER_WORD
        )
        == 1,
    )
    missing = sort_array(array_except(expected, found))
    return {
        "expected_count": size(array_distinct(expected)).cast("bigint"),
        "missing_count": size(missing).cast("bigint"),
        "missing_values": missing.cast("array<string>"),
    }


def _compare_with_stored_set(
    rule: BoundRule, table: TableContext
) -> dict[str, Column] | None:
    if not rule.has("value_set_from"):
        return None
    operand = rule.operand()
    include_nulls = not rule.flag("ignore_nulls")
    (key,), members = rule.stored_members(operand)
    measure_id = repr((operand.name, rule.rule.kwargs["value_set_from"], include_nulls))
    actual_count, expected_count, overlap_count = table.measures.overlap(
        measure_id, key, members, include_nulls
    )
    return {
        "actual_count": actual_count,
        "expected_count": expected_count,
        "unexpected_count": actual_count - overlap_count,
        "missing_count": expected_count - overlap_count,
    }


# Monotonicity and distribution


@table_rule("expect_column_values_to_be_increasing")
def _increasing(rule: BoundRule, table: TableContext) -> Finding:
    return _check_monotonic(rule, table, rising=True)


@table_rule("expect_column_values_to_be_decreasing")
def _decreasing(rule: BoundRule, table: TableContext) -> Finding:
    return _check_monotonic(rule, table, rising=False)


def _check_monotonic(rule: BoundRule, table: TableContext, rising: bool) -> Finding:
    order_by = rule.operand(rule.text("order_by", DEFAULT_ORDER_COLUMN)).scalar()
    step_count, violations, first_violation = table.measures.trend(
        rule.operand().scalar(), order_by, rising
    )
    evidence = {
        "step_count": step_count,
        "violations": violations,
        "first_violation": first_violation,
    }
    return Finding(violations == 0, violations, evidence)


@table_rule("expect_column_kl_divergence_to_be_less_than")
def _divergence(rule: BoundRule, table: TableContext) -> Finding:
    """Check the KL divergence of the non-null values from the ``weights`` in ``partition_object``.

    With ``values``, there is one weight per category, and ``other_weight`` covers all unlisted categories.
    With ascending ``edges``, there is one weight per bin: below the first edge, between edges (lower bound
    inclusive), and at or above the last edge. Any value in a zero-weight category or bin gives infinite divergence.
    """
    operand = rule.operand().scalar()
    spec = rule.section("partition_object")
    weights = spec.items("weights")
    threshold = rule.number("threshold")
    if spec.has("edges"):
        edges = spec.items("edges")
        if not all(map(is_number, edges)) or not all(
            low < high for low, high in pairwise(edges)
        ):
            raise RuleError("edges must be ascending numbers")
        value = statistics.not_nan(operand.number().value)
        conditions = statistics.bin_conditions(value, edges)
    else:
        value, category_values = operand.value, spec.items("values")
        categories = [operand.literal(item) for item in category_values]
        if None in category_values or len(set(category_values)) != len(category_values):
            raise RuleError("values must be different from each other and not null")
        conditions = [
            *(value == category for category in categories),
            ~is_in_set(value, categories),
        ]
        weights.append(spec.share("other_weight", 0))
    if len(weights) != len(conditions):
        raise RuleError("partition_object needs one weight per category or bin")
    if (
        not all(is_number(weight) and weight >= 0 for weight in weights)
        or abs(math.fsum(weights) - 1) > 1e-6
    ):
        raise RuleError("weights must not be negative and must sum to 1")

    value_count = table.measures.count(count(value))
    bin_counts = [table.measures.count(count_if(condition)) for condition in conditions]
    divergence = statistics.kl_divergence(bin_counts, value_count, weights)
    return Finding(
        divergence < float(threshold), divergence, {"value_count": value_count}
    )


def _check_bounds(rule: BoundRule, observed: Column, **evidence: Column) -> Finding:
    return Finding(rule.in_bounds(observed, DoubleType()), observed, evidence)
