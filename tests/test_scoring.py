"""Tests for row scores, row statuses and the row rule report."""

import pytest

from rowgate import (
    NullPolicy,
    RuleError,
    RuleSet,
    expect,
    find_faults,
    score_rows,
    validate,
)
from rowgate.operators.scoring import Verdicts

POSITIVE_VALUE_RULES = RuleSet.of(
    expect("column_values_to_be_between", name, min_value=1) for name in "ab"
)
UNKNOWN_TYPE_RULE = expect("column_values_to_be_pronounceable", "a")
MISSING_COLUMN_RULE = expect("column_values_to_not_be_null", "phone")


@pytest.fixture(scope="module")
def rows(frame):
    return frame("a int, b int", [(1, 1), (1, 0), (1, None), (0, None)])


@pytest.mark.parametrize(
    "policy, scores, valid",
    [
        (NullPolicy.PROPAGATE, [1, 0.5, None, None], [True, False, False, False]),
        (NullPolicy.FAIL, [1, 0.5, 0.5, 0], [True, False, False, False]),
        (NullPolicy.SKIP, [1, 0.5, 1, 0.5], [True, False, True, False]),
    ],
)
def test_null_policies(rows, policy, scores, valid):
    scored = score_rows(rows, POSITIVE_VALUE_RULES, null_policy=policy).collect()
    assert [row.score for row in scored] == scores
    assert [row.status for row in scored] == [
        "VALID" if is_valid else "INVALID" for is_valid in valid
    ]


def test_empty_rule_set_marks_all_rows_valid(rows):
    assert {
        (row.score, row.status) for row in score_rows(rows, RuleSet()).collect()
    } == {(1.0, "VALID")}
    assert validate(rows, RuleSet()).collect() == []


def test_unknown_rule_type_logs_warning_without_rejecting_rows(rows, caplog):
    assert {
        row.status
        for row in score_rows(rows, RuleSet.of([UNKNOWN_TYPE_RULE])).collect()
    } == {"VALID"}
    assert UNKNOWN_TYPE_RULE.type in caplog.text


@pytest.mark.parametrize("name", ["Score", "status", "rule_1"])
def test_result_column_name_collision_raises(rows, name):
    with pytest.raises(RuleError, match="already has"):
        score_rows(rows.withColumn(name, rows.a), POSITIVE_VALUE_RULES)


def test_scoring_large_rule_set_skips_invalid_rules(frame):
    range_rules = [
        expect("column_values_to_be_between", "a", min_value=bound)
        for bound in range(300)
    ]
    verdicts = Verdicts.on(
        frame("a int", [299, 149, None]),
        RuleSet.of([UNKNOWN_TYPE_RULE, MISSING_COLUMN_RULE, *range_rules]),
        skip_faulty=True,
    )
    scored_df = verdicts.tallied().select(
        "passed", "failed", "undecided", "score", "status", "first_failed"
    )
    assert [tuple(row) for row in scored_df.collect()] == [
        (300, 0, 0, 1.0, "VALID", None),
        (150, 150, 0, 0.5, "INVALID", 152),
        (0, 0, 300, None, "INVALID", 2),
    ]


def test_report_counts_rows_and_isolates_invalid_rules(rows):
    rules = RuleSet.of(
        [
            expect("column_values_to_be_between", "b", min_value=1),
            expect("column_values_to_be_between", "b", min_value=1, mostly=0.25),
            expect(
                "column_values_to_be_between",
                "b",
                min_value=1,
                mostly=0.51,
                ignore_nulls=True,
            ),
            expect("column_values_to_be_unique", "a"),
            expect("column_values_to_be_unique", "b", ignore_nulls=True),
            expect("column_values_to_be_unique", "a", mostly=2),
            MISSING_COLUMN_RULE,
            UNKNOWN_TYPE_RULE,
            expect("table_row_count_to_equal", value=4),
        ]
    )
    metric_columns = "checked", "passed", "failed", "observed", "success", "outcome"
    report_df = validate(rows, rules).orderBy("rule_no").select(*metric_columns)
    assert [tuple(row) for row in report_df.collect()] == [
        (4, 1, 3, 75.0, False, "FAILED"),
        (4, 1, 3, 75.0, True, "PASSED"),
        (2, 1, 1, 50.0, False, "FAILED"),
        (4, 1, 3, 75.0, False, "FAILED"),
        (2, 2, 0, 0.0, True, "PASSED"),
        (None, None, None, None, False, "ERROR"),
        (None, None, None, None, False, "ERROR"),
        (None, None, None, None, True, "ERROR"),
        (None, None, None, 4.0, True, "PASSED"),
    ]
    assert list(find_faults(rows, rules)) == ["rule_5", "rule_6", "rule_7"]


def test_uniqueness_is_checked_per_group(frame):
    df = frame(
        "`load day` int, key string",
        [(1, "a"), (1, "b"), (2, "a"), (None, "a"), (None, "a")],
    )
    report_df = validate(
        df, RuleSet.of([expect("column_values_to_be_unique", "key")]), by=["load day"]
    )
    assert {row["load day"]: row.failed for row in report_df.collect()} == {
        1: 0,
        2: 0,
        None: 2,
    }
