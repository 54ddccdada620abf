"""Tests for rules defined in files and tables."""

import datetime as dt

import pytest

from rowgate import Rule, RuleError, RuleSet, expect, load_rules, save_rules
from rowgate.sources.rule_files import load_rules_for_table, parse_rules

RULE_FILE = """
meta: {table_name: people}
expectations:
  - {type: expect_column_values_to_not_be_null, column: id}
  - {expectation_type: expect_column_mean_to_be_between, kwargs: {column: age, min_value: 18}}
  - {type: expect_column_values_to_be_null, column: note, name: no_note}
  - {type: expect_column_values_to_be_between, column: age, kwargs: [0, 120]}
  - just a word
"""

STORED_RULE_SCHEMA = "rule_id bigint, table_name string, rule_no int, rule_type string, column_name string, kwargs string"


def test_row_and_table_rules_are_numbered_by_file_position():
    rules = parse_rules(RULE_FILE)
    assert rules.name == "people"
    assert rules.row_rules.labels == ["rule_0", "no_note", "rule_3", "rule_4"]
    assert [(rule.number, rule.tested_column) for rule in rules.table_rules] == [
        (1, "age")
    ]


def test_malformed_entry_does_not_affect_other_rules():
    assert [bool(rule.defect) for rule in parse_rules(RULE_FILE)] == [
        False,
        False,
        False,
        True,
        True,
    ]


@pytest.mark.parametrize(
    "text", ["", "expectations:", "expectations: []", "meta: {table_name: t}"]
)
def test_accepts_file_without_rules(text):
    assert len(parse_rules(text)) == 0


@pytest.mark.parametrize(
    "text",
    [
        "expectations: [",
        "- a list",
        "expectations: 7",
        "expectations: [{name: a}, {name: A}]",
    ],
)
def test_rejects_invalid_rule_file(text):
    with pytest.raises(RuleError):
        parse_rules(text)


def test_save_and_load_round_trip(spark, tmp_path):
    edge_cases = [
        "no",
        "1",
        1,
        1e-7,
        None,
        "",
        " padded ",
        "é\U0001f600",
        dt.date(2025, 1, 1),
        "a: [b",
    ]
    definitions = [
        expect("column_values_to_be_in_set", "a", value_set=edge_cases),
        Rule("other", name="b"),
    ]
    rules = RuleSet.of(definitions, "people")
    save_rules(spark, rules, f"{tmp_path}/people.yaml")
    assert load_rules(spark, f"file://{tmp_path}/people.yaml") == rules
    assert load_rules_for_table(spark, str(tmp_path), "people") == rules
    with pytest.raises(FileExistsError):
        save_rules(spark, rules, f"{tmp_path}/people.yaml")


def test_missing_file_raises_unless_loaded_by_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_rules(spark, f"{tmp_path}/people.yaml")
    assert len(load_rules_for_table(spark, str(tmp_path), "people")) == 0


def test_fingerprint_ignores_position_and_version_tracks_order_and_content():
    first = expect("column_values_to_be_null", "a")
    second = expect("column_values_to_be_between", "b", min_value=0)
    rules = RuleSet.of([first, second])
    reordered = RuleSet.of([second, first])
    assert rules.rules[0].fingerprint == reordered.rules[1].fingerprint
    assert (
        len({rules.version, reordered.version, rules.edit(1, min_value=1).version}) == 3
    )
    assert rules.edit(1, min_value=0).version == rules.version
