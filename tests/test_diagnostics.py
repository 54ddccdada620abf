"""Tests for validation failure reports and reconciliation of stored layers."""

import datetime as dt
import math

from rowgate import RuleSet, add_verdicts, expect
from rowgate.operators import diagnostics
from rowgate.operators.reconciliation import offset_coverage, reconcile
from rowgate.operators.scoring import Verdicts
from rowgate.plans.quarantine import find_corrections

POSITIVE_VALUE_RULES = RuleSet.of(
    expect("column_values_to_be_between", name, min_value=1) for name in "ab"
)
DAY = dt.date(2025, 3, 1)
NEXT_DAY = dt.date(2025, 3, 2)


def index_by_first_column(df):
    return {row[0]: row[1:] for row in df.collect()}


def test_groups_invalid_rows_by_failure_pattern(frame):
    validated_df = add_verdicts(
        frame("a int, b int", [(1, 1), (1, 0), (1, 0), (1, 0), (0, None)]),
        POSITIVE_VALUE_RULES,
    )
    patterns_df = diagnostics.count_failure_patterns(validated_df, POSITIVE_VALUE_RULES)
    assert index_by_first_column(patterns_df) == {
        "TF": (3, 0.75, 0.5),
        "FN": (1, 0.25, None),
    }


def test_rejection_funnel_identifies_redundant_rule(frame):
    rules = RuleSet.of(
        [*POSITIVE_VALUE_RULES, expect("column_values_to_not_be_null", "b")]
    )
    verdicts = Verdicts.on(
        frame("a int, b int", [(1, 1), (0, 1), (0, 0), (1, 0), (1, None)]), rules
    )
    funnel_df = diagnostics.rejection_funnel(verdicts)
    assert index_by_first_column(funnel_df) == {
        "rule_0": (2, 1),
        "rule_1": (2, 1),
        "rule_2": (0, 0),
    }


def test_top_offenders_breaks_ties_lexicographically(frame):
    rows = [(0, 1, "x"), (0, 1, None), (-2, 1, "x"), (-10, 1, "x"), (None, 1, "x")]
    df = frame("a int, b int, source string", rows)
    offenders_df = diagnostics.top_offenders(
        df, POSITIVE_VALUE_RULES, "source", limit=2
    )
    assert index_by_first_column(
        offenders_df.select("place", "bad_value", "row_count", "source_count")
    ) == {
        1: ("0", 2, 1),
        2: ("-10", 1, 1),
    }


def test_tied_sources_have_same_rank(frame):
    rows = [
        ("good", 1, 1),
        (None, 1, 1),
        ("half", 1, 1),
        ("half", 1, None),
        ("bad", 0, 0),
    ]
    scorecard_df = diagnostics.build_source_scorecard(
        frame("source string, a int, b int", rows), POSITIVE_VALUE_RULES, "source"
    )
    assert index_by_first_column(
        scorecard_df.select("source", "place", "worst_rule")
    ) == {
        "good": (1, None),
        None: (1, None),
        "half": (3, 1),
        "bad": (4, 0),
    }


def test_baseline_rate_aggregates_counts_over_calendar_day_window(frame):
    daily_counts = [(1, 10, 5), (2, 90, 5), (8, 10, 2), (16, 1, 1)]
    rows = [
        (dt.date(2025, 3, day), 0, checked, failed)
        for day, checked, failed in daily_counts
    ]
    trend_df = diagnostics.fail_rate_trend(
        frame("day date, rule_no int, checked bigint, failed bigint", rows), "day"
    )
    assert [
        (row.baseline_rate, row.alert) for row in trend_df.orderBy("day").collect()
    ] == [
        (None, False),
        (50, False),
        (10, True),
        (None, False),
    ]


def test_distinguishes_exact_duplicates_from_conflicting_versions(frame):
    rows = [
        *[("copied", None, math.nan, DAY)] * 2,
        ("edited", "x", 1.0, DAY),
        ("edited", None, 1.0, NEXT_DAY),
        ("single", "x", 1.0, DAY),
        *[(None, "x", 1.0, DAY)] * 2,
    ]
    records_df = frame("id string, name string, pay double, day date", rows)
    duplicates_df = diagnostics.find_conflicting_duplicates(
        records_df, "id", ["name", "pay"], "day"
    )
    assert index_by_first_column(duplicates_df) == {
        "copied": (2, 1, [], DAY, DAY),
        "edited": (2, 2, ["name"], DAY, NEXT_DAY),
    }


def test_reconcile_detects_discrepancies_when_row_counts_match(frame):
    def make_keys_df(*keys):
        return frame(
            "key int, day date", [(key, DAY if key < 10 else NEXT_DAY) for key in keys]
        )

    audit_df = reconcile(
        make_keys_df(1, 2, 3, 10),
        {"silver": make_keys_df(1, 9, 10), "quarantine": make_keys_df(1)},
        "key",
        "day",
    )
    assert audit_df.columns[4:] == ["lost", "doubled", "unknown", "balanced"]
    assert index_by_first_column(audit_df) == {
        DAY: (3, 2, 1, 2, 1, 1, False),
        NEXT_DAY: (1, 1, 0, 0, 0, 0, True),
    }


def test_offset_coverage_detects_gap_despite_duplicate_offset(frame):
    rows = [(0, 5, "VALID"), (0, 5, "VALID"), (0, 8, "INVALID")]
    stored_df = frame("log_partition int, log_offset bigint, status string", rows)
    assert index_by_first_column(offset_coverage(stored_df)) == {0: (3, 2, 5, 8, 2)}


def test_finds_corrections_across_hours_and_with_tied_timestamps(frame):
    def make_timestamp(hour, second=0.0):
        return dt.datetime(2025, 3, 1, hour) + dt.timedelta(seconds=second)

    messages = [
        ("a", make_timestamp(1, 0.9), False),
        ("a", make_timestamp(2), False),
        ("a", make_timestamp(2), True),
        ("a", make_timestamp(2), False),
        ("a", make_timestamp(1), True),
    ]
    messages += [
        ("", make_timestamp(1), False),
        (None, make_timestamp(1), False),
        (None, make_timestamp(2), True),
    ]
    rows = [(message_id, *message) for message_id, message in enumerate(messages)]
    messages_df = frame(
        "message_id long, id string, received_at timestamp_ntz, ok boolean", rows
    )
    assert sorted(
        map(tuple, find_corrections(messages_df, "id", messages_df.ok).collect())
    ) == [
        (0, "a", "corrected", 2, 3599),
        (1, "a", "corrected", 2, 0),
        (3, "a", "stale", None, None),
        (5, "", "never_valid", None, None),
        (6, None, "no_id", None, None),
    ]
