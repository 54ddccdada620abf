"""Tests for each table rule's observed value and pass/fail result on a small table."""

import datetime as dt
import math
import statistics
from decimal import Decimal

import pytest

from rowgate import RuleError, RuleSet, expect, judge_table, validate
from rowgate.operators.table_rules import TABLE_RULES

SCHEMA = "step int, role string, pay double, amount decimal(38,2), big bigint, nothing int, transaction_date date"
COLUMN_NAMES = ["step", "role", "pay", "amount", "big", "nothing", "transaction_date"]
LARGE_DECIMAL = Decimal("9" * 36)
ROWS = [
    (1, "Dev", 10.0, LARGE_DECIMAL, 2**63 - 1, None, dt.date(2025, 1, 1)),
    (2, "Dev", 30.0, LARGE_DECIMAL, 2**63 - 1, None, dt.date(2025, 1, 2)),
    (3, "User", 20.0, None, None, None, dt.date(2025, 1, 2)),
    (4, "User", math.nan, None, None, None, dt.date(2025, 1, 3)),
    (5, "Admin", 40.0, None, None, None, dt.date(2025, 1, 4)),
    (6, None, None, None, None, None, dt.date(2025, 1, 4)),
]
GRANTS_LOOKUP = {"table": "grants", "columns": ["role"]}
BALANCED_ROLE_DISTRIBUTION = {
    "values": ["Dev", "User"],
    "weights": [0.4, 0.4],
    "other_weight": 0.2,
}


def between(statistic, name=None, low=None, high=None, **kwargs):
    return expect(
        f"{statistic}_to_be_between", name, min_value=low, max_value=high, **kwargs
    )


def quantiles(name, probabilities, value_ranges, **kwargs):
    quantile_ranges = {"quantiles": probabilities, "value_ranges": value_ranges}
    return between(
        "column_quantile_values", name, quantile_ranges=quantile_ranges, **kwargs
    )


def make_kl_divergence_rule(name, **partition_object):
    return expect(
        "column_kl_divergence_to_be_less_than",
        name,
        partition_object=partition_object,
        threshold=0.05,
    )


# Each case is (rule, expected observed value, expected success).
CASES = [
    (expect("table_row_count_to_equal", value=6), 6, True),
    (expect("table_row_count_to_equal", value=0), 6, False),
    (between("table_row_count", high=5), 6, False),
    (
        expect("table_row_count_to_equal_other_table", other_table_name="grants"),
        6,
        False,
    ),
    (expect("column_to_exist", "role"), 7, True),
    (expect("column_to_exist", "Role"), 7, False),
    (expect("table_column_count_to_equal", value=7), 7, True),
    (between("table_column_count", low=8), 7, False),
    (expect("table_columns_to_match_ordered_list", column_list=COLUMN_NAMES), 7, True),
    (
        expect("table_columns_to_match_ordered_list", column_list=sorted(COLUMN_NAMES)),
        7,
        False,
    ),
    (expect("table_columns_to_match_set", column_set=sorted(COLUMN_NAMES)), 7, True),
    (expect("table_columns_to_match_set", column_set=["pay"]), 7, False),
    (
        expect("table_columns_to_match_set", column_set=["pay"], exact_match=False),
        7,
        True,
    ),
    (between("column_min", "pay", 10, 10), 10, True),
    (between("column_min", "nothing"), None, False),
    (between("column_min", "transaction_date", "2025-01-01"), None, True),
    (between("column_max", "pay", 0), math.nan, False),
    (between("column_mean", "pay", 0), math.nan, False),
    (between("column_mean", "pay", 25, 25, finite_only=True), 25, True),
    (between("column_sum", "amount", 0), 2e36, True),
    (between("column_sum", "big", 0), 2.0**64, True),
    (between("column_stdev", "step", 0, 1), statistics.stdev(range(1, 7)), False),
    (between("column_median", "pay", 25, 25), 25, True),
    (between("column_median", "nothing"), None, False),
    (quantiles("pay", [0.75], [[30, None]], relative_error=0), 30, True),
    (quantiles("step", [0, 1], [[1, 1], [0, 5]]), None, False),
    (quantiles("nothing", [0.5], [[None, None]]), None, False),
    (between("column_proportion_of_non_null_values", "role", 0.8), 5 / 6, True),
    (between("column_unique_value_count", "role", 3, 3), 3, True),
    (between("column_unique_value_count", "nothing", 0, 0, approximate=True), 0, True),
    (between("column_proportion_of_unique_values", "role", 0.6), 0.5, False),
    (
        expect(
            "compound_columns_to_be_unique", column_list=["role", "transaction_date"]
        ),
        6,
        True,
    ),
    (expect("compound_columns_to_be_unique", column_list=["big", "nothing"]), 2, False),
    (
        expect(
            "column_distinct_values_to_be_in_set",
            "role",
            value_set=["Dev", "User", "Admin"],
        ),
        1,
        False,
    ),
    (
        expect(
            "column_distinct_values_to_be_in_set",
            "role",
            value_set=["Dev", "User", "Admin", None],
        ),
        0,
        True,
    ),
    (
        expect(
            "column_distinct_values_to_be_in_set",
            "role",
            value_set=["Dev", "User"],
            ignore_nulls=True,
        ),
        1,
        False,
    ),
    (
        expect(
            "column_distinct_values_to_be_in_set", "role", value_set_from=GRANTS_LOOKUP
        ),
        3,
        False,
    ),
    (
        expect(
            "column_distinct_values_to_contain_set",
            "role",
            value_set=["Dev", "Admin", "Dev"],
        ),
        2,
        True,
    ),
    (
        expect("column_distinct_values_to_contain_set", "step", value_set=[1, 7]),
        1,
        False,
    ),
    (expect("column_distinct_values_to_contain_set", "role", value_set=[]), 0, True),
    (
        expect(
            "column_distinct_values_to_contain_set", "pay", value_set=[None, *range(40)]
        ),
        4,
        False,
    ),
    (
        expect(
            "column_distinct_values_to_contain_set",
            "role",
            value_set_from=GRANTS_LOOKUP,
        ),
        1,
        False,
    ),
    (
        expect(
            "column_distinct_values_to_equal_set",
            "role",
            value_set=["Dev", "User", "Admin", None],
        ),
        0,
        True,
    ),
    (
        expect(
            "column_distinct_values_to_equal_set", "role", value_set=["Dev", "Intern"]
        ),
        4,
        False,
    ),
    (
        expect("column_most_common_value_to_be_in_set", "role", value_set=["Dev"]),
        2,
        True,
    ),
    (
        expect("column_most_common_value_to_be_in_set", "role", value_set=["User"]),
        2,
        False,
    ),
    (expect("column_most_common_value_to_be_in_set", "big", value_set=[None]), 4, True),
    (expect("column_values_to_be_increasing", "step"), 0, True),
    (expect("column_values_to_be_increasing", "pay", order_by="step"), 2, False),
    (expect("column_values_to_be_decreasing", "step"), 3, False),
    (expect("column_values_to_be_decreasing", "nothing"), 0, True),
    (make_kl_divergence_rule("role", **BALANCED_ROLE_DISTRIBUTION), 0, True),
    (make_kl_divergence_rule("role", values=["Dev"], weights=[1]), math.inf, False),
    (
        make_kl_divergence_rule("pay", edges=[20], weights=[0.5, 0.5]),
        0.25 * math.log(0.5) + 0.75 * math.log(1.5),
        False,
    ),
]
RULES = RuleSet.of(rule for rule, _, _ in CASES)


@pytest.fixture(scope="module")
def tables(frame):
    return {"grants": frame("role string", ["Dev", "Dev", "Intern", None])}


@pytest.fixture(scope="module")
def report(frame, tables):
    return {
        row.rule_no: row
        for row in validate(frame(SCHEMA, ROWS), RULES, tables=tables).collect()
    }


@pytest.mark.parametrize("number", range(len(CASES)), ids=[rule.type for rule in RULES])
def test_rule_reports_expected_observed_value_and_success(report, number):
    _, expected_value, expected_success = CASES[number]
    assert report[number].problem is None
    assert report[number].observed == pytest.approx(expected_value, nan_ok=True)
    assert report[number].success is expected_success


def test_every_rule_type_has_a_case():
    assert {rule.type for rule in RULES.table_rules} == set(TABLE_RULES)


def test_rules_are_evaluated_on_empty_table(frame, tables):
    report = (
        validate(frame(SCHEMA, []), RULES, tables=tables).orderBy("rule_no").collect()
    )
    assert [(row.total, row.problem) for row in report] == [(0, None)] * len(RULES)
    assert None not in [row.success for row in report]
    assert [
        row.success
        for row in report
        if row.rule_type == "expect_table_row_count_to_equal"
    ] == [False, True]
    assert not any(
        row.success
        for row in report
        if any(word in row.rule_type for word in ("mean", "median", "common"))
    )


def test_rules_are_evaluated_per_group_including_empty_expected_groups(frame):
    rules = RuleSet.named(
        steps=between("column_unique_value_count", "step", 2),
        middle=between("column_median", "step"),
    )
    expected_groups_df = frame("role string", ["Dev", "Intern"])
    results_df = judge_table(
        frame(SCHEMA, ROWS), rules, by=["role"], expected_groups=expected_groups_df
    )
    assert {
        row.role: (row.row_count, row.steps.success, row.middle.observed)
        for row in results_df.collect()
    } == {
        "Dev": (2, True, 1.5),
        "User": (2, True, 3.5),
        "Admin": (1, False, 5),
        None: (1, False, 6),
        "Intern": (0, False, None),
    }


def test_each_group_is_compared_with_full_lookup_set(frame, tables):
    rule = expect(
        "column_distinct_values_to_equal_set",
        "role",
        value_set_from=GRANTS_LOOKUP,
        ignore_nulls=True,
    )
    results_df = judge_table(
        frame(SCHEMA, ROWS),
        RuleSet.named(same=rule),
        by=["transaction_date"],
        tables=tables,
    )
    counts_df = results_df.orderBy("transaction_date").select(
        "same.unexpected_count", "same.missing_count"
    )
    assert list(map(tuple, counts_df.collect())) == [(0, 1), (1, 1), (1, 2), (1, 2)]


@pytest.mark.parametrize(
    "rule, complaint",
    [
        (expect("table_to_be_fresh"), "unknown table rule"),
        (expect("table_row_count_to_equal"), "value is missing"),
        (between("column_mean", "role"), "needs a number column"),
        (quantiles("pay", [0.25, 0.5], [[0, 1]]), "as many ranges"),
        (quantiles("pay", [50], [[0, 1]]), "from 0 to 1"),
        (expect("compound_columns_to_be_unique", column_list=[]), "names no column"),
        (
            expect("column_values_to_be_increasing", "pay", order_by="time"),
            "no column 'time'",
        ),
        (make_kl_divergence_rule("role", values=["Dev"], weights=[0.5]), "sum to 1"),
        (
            make_kl_divergence_rule("pay", edges=[2, 1], weights=[0.2, 0.3, 0.5]),
            "ascending",
        ),
    ],
)
def test_invalid_rule_raises_rule_error(frame, rule, complaint):
    with pytest.raises(RuleError, match=complaint):
        judge_table(frame(SCHEMA, []), RuleSet.of([rule]))
