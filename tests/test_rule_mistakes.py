"""Tests for misspelt rules, extreme parameter values and custom rules."""

import re

import pytest
from pyspark.sql.functions import skewness

from rowgate import (
    NullPolicy,
    RuleError,
    RuleSet,
    expect,
    find_faults,
    score_rows,
    validate,
)
from rowgate.operators.table_rules import TABLE_RULES, Finding, table_rule
from rowgate.plans.validation import show_report
from rowgate.rules import KNOWN_KINDS
from rowgate.sources.rule_files import parse_rules, rule_from_entry


@pytest.fixture(scope="module")
def people(frame):
    return frame("name string, age int", [("abc", 500), ("7", 1), (None, 2)])


def test_extreme_parameter_does_not_affect_other_rules(people):
    rules = [
        expect("column_values_to_be_of_type", "name", type="time"),
        expect("table_row_count_to_equal", value=10**400),
        expect("table_row_count_to_equal", value=3),
    ]
    assert [row.outcome for row in validate(people, RuleSet.of(rules)).collect()] == [
        "ERROR",
        "ERROR",
        "PASSED",
    ]


def test_rejects_misspelt_expectations_key():
    with pytest.raises(RuleError, match="unknown key.* expectation$"):
        parse_rules(
            "expectation: [{type: expect_column_values_to_be_null, column: age}]"
        )


def test_reports_unused_keys_and_unsafe_regex_patterns(people):
    rules = parse_rules(r"""
        expectations:
          - {type: expect_column_values_to_be_between, column: age, kwargs: {max_vaule: 120}}
          - {type: expect_column_values_to_be_between, column: age, kwarg: {max_value: 120}}
          - type: expect_column_quantile_values_to_be_between
            kwargs: {column: age, quantile_ranges: {quantile: [0.1], value_ranges: [[0, 9]]}}
          - {type: expect_column_values_to_match_regex, column: name, kwargs: {regex: '^\{(.|\s)*\}$'}}
          - {type: expect_column_values_to_match_regex, column: name, kwargs: {regex: '([a|b])*(c|d)*+', mostly: 0.9}}
    """)
    messages = [str(error) for error in find_faults(people, rules).values()]
    expected_terms = ["max_vaule", "kwarg", "quantile_ranges.quantile", "stack"]
    assert all(
        term in message for term, message in zip(expected_terms, messages, strict=True)
    )


def test_every_rule_type_has_pascal_case_alias():
    for name in KNOWN_KINDS:
        assert rule_from_entry({"type": name.title().replace("_", "")}).type == name
    assert (
        rule_from_entry({"type": "ExpectColumnKLDivergenceToBeLessThan"}).type
        in KNOWN_KINDS
    )


def test_custom_table_rule_runs_regardless_of_name(people, monkeypatch):
    name = "expect_column_skewness_to_be_between"
    for registry in (TABLE_RULES, KNOWN_KINDS):
        monkeypatch.setitem(registry, name, None)
    table_rule(name)(
        lambda rule, table: Finding(
            table.measures.aggregate(skewness(rule.operand().value)) < 0
        )
    )
    (row,) = validate(
        people, RuleSet.of([expect("column_skewness_to_be_between", "age")])
    ).collect()
    assert (row.kind, row.outcome) == ("table", "FAILED")


def test_unparseable_string_is_not_skipped_as_null(people):
    rules = RuleSet.of([expect("column_values_to_be_between", "name", min_value=0)])
    scored_df = score_rows(people, rules, null_policy=NullPolicy.SKIP)
    assert [row.status for row in scored_df.collect()] == ["INVALID", "VALID", "VALID"]


def test_negative_zero_matches_zero_for_any_value_set_size(frame):
    df = frame("x double", [-0.0, *map(float, range(1, 129))])
    sets = ([float(member) for member in range(size)] for size in (1, 32, 33, 130))
    rules = RuleSet.of(
        expect("column_distinct_values_to_contain_set", "x", value_set=members)
        for members in sets
    )
    results = validate(df, rules).select("observed", "success").collect()
    assert results == [(1, True), (32, True), (33, True), (129, False)]


def test_show_report_lists_failures_first_with_details(people, capsys):
    rules = [
        expect("column_to_exist", "age"),
        expect("column_most_common_value_to_be_in_set", "age", value_set=[9]),
    ]
    show_report(validate(people, RuleSet.of(rules)), max_rows=1)
    assert re.search(r'FAILED *\|\{"top_value":1', capsys.readouterr().out)
