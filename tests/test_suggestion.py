"""Tests for table profiling, rule suggestion and learning rule parameters from data."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from rowgate import RuleSet, expect, suggest_rules, validate
from rowgate.plans.learning import learn_bounds, learn_distribution
from rowgate.plans.suggestion import KIND_OF_RULE_TYPE, text_value_sets
from rowgate.sources.rule_files import format_rules, parse_rules

ROW_COUNT = 500

# Column name -> (data type, function returning the value for row i, expected kinds of suggested rules).
COLUMN_CASES = {
    "key": ("string", lambda i: f"k{i}", {"not_null", "unique", "type_check"}),
    "sparse": (
        "string",
        lambda i: None if i < 24 else f"s{i}",
        {"not_null", "type_check"},
    ),
    "too sparse": ("string", lambda i: None if i < 25 else f"s{i}", {"type_check"}),
    "nineteen": (
        "string",
        lambda i: f"c{min(i, 18)}",
        {"not_null", "value_set", "type_check"},
    ),
    "twenty": ("string", lambda i: f"c{min(i, 19)}", {"not_null", "type_check"}),
    "measure": ("int", lambda i: i % 100, {"not_null", "range", "type_check"}),
    "signed": ("double", lambda i: i % 100 - 1.0, {"not_null", "range", "type_check"}),
    "constant": ("float", lambda i: 0.1, {"not_null", "value_set", "type_check"}),
    "price": (
        "decimal(30,2)",
        lambda i: Decimal(f"{10**20}.01"),
        {"not_null", "value_set", "type_check"},
    ),
    "day": ("date", lambda i: dt.date(2025, 1, 1 + i % 2), {"not_null", "value_set"}),
    "moment": (
        "timestamp_ntz",
        lambda i: dt.datetime(2025, 1, 1, microsecond=i % 2),
        {"not_null", "value_set"},
    ),
    "flag": ("boolean", lambda i: i % 2 == 0, {"not_null", "value_set"}),
    "contact": (
        "string",
        lambda i: f"p{i % 99}@mail.example",
        {"not_null", "type_check", "email_format"},
    ),
    "labels": ("map<string, int>", lambda i: [("a", i)], {"not_null"}),
    "void": ("date", lambda i: None, set()),
}


@pytest.fixture(scope="module")
def rows(frame):
    schema = ", ".join(
        f"`{name}` {data_type}" for name, (data_type, _, _) in COLUMN_CASES.items()
    )
    return frame(
        schema,
        [
            tuple(value_fn(i) for _, value_fn, _ in COLUMN_CASES.values())
            for i in range(ROW_COUNT)
        ],
    )


@pytest.fixture(scope="module")
def suggested(rows):
    return suggest_rules(rows)


def test_suggested_rule_kinds_match_column_statistics(suggested):
    actual = {
        name: {
            KIND_OF_RULE_TYPE[rule.type] for rule in suggested if rule.column == name
        }
        for name in COLUMN_CASES
    }
    assert actual == {
        name: expected_kinds for name, (_, _, expected_kinds) in COLUMN_CASES.items()
    }


def test_suggested_parameters(suggested):
    kwargs = {
        (rule.column, KIND_OF_RULE_TYPE[rule.type]): rule.kwargs for rule in suggested
    }
    assert (
        kwargs["key", "not_null"]["mostly"],
        kwargs["sparse", "not_null"]["mostly"],
    ) == (1, 0.95)
    assert set(kwargs["nineteen", "value_set"]["value_set"]) == {
        f"c{i}" for i in range(19)
    }
    assert (
        kwargs["measure", "range"]["min_value"]
        == 0
        > kwargs["signed", "range"]["min_value"]
    )


def test_suggested_rules_pass_on_source_table_after_serialization_round_trip(
    rows, suggested
):
    report = validate(rows, parse_rules(format_rules(suggested))).collect()
    assert [row.outcome for row in report] == ["PASSED"] * len(suggested)


@pytest.mark.parametrize("describe", [text_value_sets])
def test_profile_is_empty_without_eligible_columns(rows, describe):
    assert describe(rows.select("flag")).collect() == []


def test_learned_bounds_accept_typical_batches_and_flag_outliers(frame):
    history_df = frame(
        "day int",
        [day for day, row_count in enumerate([9, 10, 11]) for _ in range(row_count)],
    )
    rules = learn_bounds(
        history_df, RuleSet.of([expect("table_row_count_to_be_between")]), by=["day"]
    )
    assert rules.rules[0].kwargs == pytest.approx({"min_value": 7, "max_value": 13})
    report_df = validate(frame("day int", [1] * 12 + [2] * 6), rules, by=["day"])
    assert {row.day: row.success for row in report_df.collect()} == {1: True, 2: False}


def test_learned_distribution_smooths_empty_bins(frame):
    rule = learn_distribution(
        frame("pay double", [1.0, 2.0, 10.0, math.nan, None]),
        "pay",
        [0, 10],
        threshold=0.1,
    )
    assert rule.kwargs["partition_object"]["weights"] == pytest.approx(
        [1 / 6, 3 / 6, 2 / 6]
    )
    assert validate(
        frame("pay double", [-1.0]), RuleSet.of([rule])
    ).first().observed == pytest.approx(math.log(6))
