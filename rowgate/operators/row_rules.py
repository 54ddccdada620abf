"""Row-level rules, each compiled to a nullable boolean verdict column.

A null operand yields a null verdict, except for null checks, type checks, date format checks and
uniqueness within a record, which always return true or false.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import ParseException
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    equal_null,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    CharType,
    DataType,
    DoubleType,
    IntegerType,
    NumericType,
    StringType,
    TimeType,
    TimestampType,
    VarcharType,
)

from rowgate.functions.columns import TIME_TYPES, columns
from rowgate.functions.json_text import is_json_parseable
from rowgate.functions.predicates import (
    all_distinct,
    all_of,
    any_of,
    is_in_set,
    propagate_null,
)
from rowgate.functions.text import (
    fits_like,
    matches_strftime,
    matches_regex,
    is_castable,
)
from rowgate.operators.binding import (
    BoundRule,
    Operand,
    Tables,
    rule_faults,
    is_same_type_family,
)
from rowgate.operators.lookup import Lookups
from rowgate.rules import KNOWN_KINDS, ROW, Rule, RuleError, UnknownRuleType

RowRule = Callable[[BoundRule, Lookups], Column]

ROW_RULES: dict[str, RowRule] = {}

# Type names accepted in rule files in addition to Spark SQL's own: Spark's class names without the
# "Type" suffix, and common Python and NumPy names.
_TYPE_ALIASES = {
    "str": "string",
    "object": "string",
    "bool": "boolean",
    "int32": "int",
    "int64": "bigint",
    "float32": "float",
    "float64": "double",
    "timestampntz": "timestamp_ntz",
}


def row_verdict(rule: Rule, lookups: Lookups, tables: Tables | None = None) -> Column:
    """Build the verdict column for ``rule`` on ``lookups.rows``. With ``ignore_nulls``, null values pass."""
    if rule.type not in ROW_RULES:
        raise UnknownRuleType(f"unknown row rule type {rule.type!r}")
    bound_rule = BoundRule(rule, lookups.rows.schema, tables)
    with rule_faults():
        verdict = ROW_RULES[rule.type](bound_rule, lookups)
    return (
        isnull(bound_rule.operand().value) | verdict
        if bound_rule.flag("ignore_nulls")
        else verdict
    )


def row_rule(name: str, *, negated: str | None = None) -> Callable[[RowRule], RowRule]:
    """Return a decorator that registers a rule type and, optionally, its negation under the name ``negated``."""

    def register(builder: RowRule) -> RowRule:
        ROW_RULES[name], KNOWN_KINDS[name] = builder, ROW
        if negated:
            row_rule(negated)(lambda rule, lookups: ~builder(rule, lookups))
        return builder

    return register


@row_rule(
    "expect_column_values_to_be_null", negated="expect_column_values_to_not_be_null"
)
def _is_null(rule: BoundRule, lookups: Lookups) -> Column:
    return isnull(rule.operand().value)


@row_rule("expect_column_values_to_be_of_type")
def _is_of_type(rule: BoundRule, lookups: Lookups) -> Column:
    return _has_type(
        rule.operand(), rule.text("type_" if rule.has("type_") else "type")
    )


@row_rule("expect_column_values_to_be_in_type_list")
def _in_type_list(rule: BoundRule, lookups: Lookups) -> Column:
    operand = rule.operand()
    return any_of(_has_type(operand, name) for name in rule.texts("type_list"))


@row_rule("expect_column_values_to_be_json_parseable")
def _json_parseable(rule: BoundRule, lookups: Lookups) -> Column:
    return is_json_parseable(rule.operand().as_text())


@row_rule("expect_column_values_to_be_between")
def _between(rule: BoundRule, lookups: Lookups) -> Column:
    """Check that values are within bounds. Strings that cannot be cast to the bounds' type yield false, not null."""
    operand = rule.operand().scalar()
    verdict = rule.in_bounds(operand.value, operand.type)
    if isinstance(operand.type, StringType):
        return coalesce(verdict, propagate_null(operand.value, lit(False)))
    return verdict


@row_rule(
    "expect_column_values_to_be_in_set", negated="expect_column_values_to_not_be_in_set"
)
def _in_set(rule: BoundRule, lookups: Lookups) -> Column:
    operand = rule.operand()
    if rule.has("value_set_from"):
        return propagate_null(
            operand.value, lookups.contains(*rule.stored_members(operand))
        )
    return is_in_set(operand.value, rule.members(operand))


@row_rule(
    "expect_column_values_to_match_regex",
    negated="expect_column_values_to_not_match_regex",
)
def _matches_regex(rule: BoundRule, lookups: Lookups) -> Column:
    return matches_regex(rule.operand().as_text(), rule.text("regex"))


@row_rule(
    "expect_column_values_to_match_regex_list",
    negated="expect_column_values_to_not_match_regex_list",
)
def _matches_regex_list(rule: BoundRule, lookups: Lookups) -> Column:
    return _match_list(rule, "regex_list", matches_regex)


@row_rule(
    "expect_column_values_to_match_like_pattern",
    negated="expect_column_values_to_not_match_like_pattern",
)
def _matches_like(rule: BoundRule, lookups: Lookups) -> Column:
    return fits_like(rule.operand().as_text(), rule.text("like_pattern"))


@row_rule(
    "expect_column_values_to_match_like_pattern_list",
    negated="expect_column_values_to_not_match_like_pattern_list",
)
def _matches_like_list(rule: BoundRule, lookups: Lookups) -> Column:
    return _match_list(rule, "like_pattern_list", fits_like)


@row_rule("expect_column_value_lengths_to_be_between")
def _length_between(rule: BoundRule, lookups: Lookups) -> Column:
    return rule.in_bounds(length(rule.operand().as_text()), IntegerType())


@row_rule("expect_column_value_lengths_to_equal")
def _length_equal(rule: BoundRule, lookups: Lookups) -> Column:
    return length(rule.operand().as_text()) == float(rule.number("value"))


@row_rule("expect_column_values_to_match_strftime_format")
def _matches_strftime(rule: BoundRule, lookups: Lookups) -> Column:
    return matches_strftime(rule.operand().as_text(), rule.text("strftime_format"))


@row_rule("expect_column_values_to_be_dateutil_parseable")
def _timestamp_parseable(rule: BoundRule, lookups: Lookups) -> Column:
    return is_castable(rule.operand().as_text(), TimestampType())


@row_rule("expect_column_pair_values_a_to_be_greater_than_b")
def _pair_greater(rule: BoundRule, lookups: Lookups) -> Column:
    a, b = _comparable_pair(rule)
    return a >= b if rule.flag("or_equal") else a > b


@row_rule("expect_column_pair_values_to_be_equal")
def _pair_equal(rule: BoundRule, lookups: Lookups) -> Column:
    a, b = _comparable_pair(rule)
    return equal_null(a, b) if rule.flag("null_safe") else a == b


@row_rule("expect_column_pair_values_to_be_in_set")
def _pair_in_set(rule: BoundRule, lookups: Lookups) -> Column:
    """Check pair membership. A pair containing a null yields null if it could match an allowed pair, else false."""
    a = rule.operand()
    b = rule.operand(rule.text("column_B"))
    if rule.has("value_set_from"):
        join_keys, pairs_df = rule.stored_members(a, b)
        # Expand each pair with its null variants so that a single join covers all cases.
        variants_df = pairs_df.selectExpr(
            "stack(4, member_0, member_1, member_0, NULL, NULL, member_1, NULL, NULL)"
        )
        return when(~lookups.contains(join_keys, variants_df), False).when(
            isnotnull(a.value) & isnotnull(b.value), True
        )
    allowed_pairs = rule.items("value_set", [])
    if not all(
        isinstance(pair, (list, tuple)) and len(pair) == 2 for pair in allowed_pairs
    ):
        raise RuleError("value_set must be a list of pairs")
    return any_of(
        (a.value == a.literal(first)) & (b.value == b.literal(second))
        for first, second in allowed_pairs
    )


@row_rule("expect_select_column_values_to_be_unique_within_record")
def _unique_within_record(rule: BoundRule, lookups: Lookups) -> Column:
    operands = [operand.comparable() for operand in rule.operands("column_list")]
    return all_distinct(
        [
            operand.value if is_same_type_family(*operands) else operand.as_text()
            for operand in operands
        ]
    )


@row_rule("expect_column_values_to_be_unique")
def _unique(rule: BoundRule, lookups: Lookups) -> Column:
    """Fail every row with a duplicated value. Aggregating before the join reduces a hot key to one lookup row."""
    value = rule.operand().comparable().value
    join_keys = [*columns(lookups.by), value]
    aliased_keys = [key.alias(f"key_{i}") for i, key in enumerate(join_keys)]
    duplicates_df = (
        lookups.rows.groupBy(*aliased_keys).count().where("count > 1").drop("count")
    )
    return propagate_null(
        value, ~lookups.contains(join_keys, duplicates_df, stored=False)
    )


def _match_list(
    rule: BoundRule, patterns_key: str, matcher: Callable[[Column, str], Column]
) -> Column:
    text = rule.operand().as_text()
    combine = {"any": any_of, "all": all_of}.get(rule.text("match_on", "any"))
    if combine is None:
        raise RuleError("match_on must be 'any' or 'all'")
    return combine(matcher(text, pattern) for pattern in rule.texts(patterns_key, []))


def _has_type(operand: Operand, type_name: str) -> Column:
    """Check that values can be cast to ``type_name``. Non-string values must also be in the same type family."""
    normalized_name = type_name.lower().removesuffix("type")
    try:
        target_type = DataType.fromDDL(
            _TYPE_ALIASES.get(normalized_name, normalized_name)
        )
    except ParseException:
        raise RuleError(f"unknown type {type_name!r}") from None
    if isinstance(target_type, (TimeType, CharType, VarcharType)):
        raise RuleError(f"values cannot be tested for the type {type_name!r}")
    if isinstance(operand.type, StringType) and isinstance(target_type, AtomicType):
        return is_castable(operand.value, target_type)
    if is_same_type_family(operand, Operand(operand.name, operand.value, target_type)):
        return isnotnull(operand.value.try_cast(target_type))
    return lit(False)


def _comparable_pair(rule: BoundRule) -> tuple[Column, Column]:
    """Return both columns of a pair rule, coerced to comparable types.

    A string paired with a numeric or temporal column is cast to match it, and becomes null if the cast fails.
    """
    a = rule.operand().comparable()
    b = rule.operand(rule.text("column_B")).comparable()
    if is_same_type_family(a, b):
        return a.value, b.value
    string_operand, other_operand = (a, b) if isinstance(a.type, StringType) else (b, a)
    if isinstance(string_operand.type, StringType) and isinstance(
        other_operand.type, (NumericType, *TIME_TYPES)
    ):
        common_type = (
            DoubleType()
            if isinstance(other_operand.type, NumericType)
            else other_operand.type
        )
        return a.value.try_cast(common_type), b.value.try_cast(common_type)
    raise RuleError(
        f"columns {a.name!r} and {b.name!r} have types that cannot be compared"
    )
