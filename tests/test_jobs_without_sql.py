"""Compare jobs that produce approximate, sampled or free-text output with Python references over the same tables."""

import datetime as dt
import json
import math
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from rowgate.jobs import table_checks, upkeep
from rowgate.jobs.common_sql import DECODED_MESSAGES, VALIDATED_MESSAGES
from rowgate.profiles import standard_roles
from tests.comparing import assert_same_rows, run_sql


def read_columns(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()


def group_by_key(keys, values):
    groups = defaultdict(list)
    for key, value in zip(keys, values):
        groups[key].append(value)
    return groups


def count_distinct(values):
    """Count distinct non-null values, treating all NaNs as equal and -0.0 as 0.0."""
    return len(
        {
            repr(value + 0.0 if isinstance(value, float) else value)
            for value in values
            if value is not None
        }
    )


def get_sorted_finite_values(values):
    return sorted(
        float(value) for value in values if value is not None and math.isfinite(value)
    )


def assert_near_quantile(observed, sorted_values, quantile):
    min_rank = math.floor((quantile - 0.05) * len(sorted_values))
    max_rank = math.ceil((quantile + 0.05) * len(sorted_values))
    assert observed in (sorted_values[max(min_rank, 1) - 1 : max_rank] or [None])


def assert_distinct_proportion(row, values):
    assert row.row_count == len(values)
    assert row.distinct_estimate == pytest.approx(
        count_distinct(values), rel=0.05, abs=2
    )
    assert row.proportion == min(row.distinct_estimate / row.row_count, 1)
    assert row.success == (row.proportion >= 0.75)


@pytest.fixture(params=["odd_dir", "larger_sample_dir"])
def data_dir(request):
    """Return each dataset directory. Sketches are exact on small inputs, so a larger sample is also tested."""
    return request.getfixturevalue(request.param)


def test_approx_quantile_rule(spark, data_dir):
    records = read_columns(data_dir, "profile_records")
    values_by_date = {
        name: group_by_key(records["load_date"], records[name])
        for name in ("age", "salary")
    }
    result = table_checks.approx_quantile_rule(spark, data_dir).collect()
    assert len(result) == len(values_by_date["age"]) * 2 * 3
    ranges = {
        "age": [(30, 40), (37, 47), (45, 55)],
        "salary": [(2500, 3600), (3900, 5000), (5500, 6900)],
    }
    in_range_flags = group_by_key(
        [row[:2] for row in result], [row.in_range for row in result]
    )
    for row in result:
        values = sorted(
            v
            for v in values_by_date[row.column_name][row.load_date]
            if v is not None and not math.isnan(v)
        )
        assert row.value_count == len(values)
        assert_near_quantile(row.observed, values, row.percent_point / 100)
        low, high = ranges[row.column_name][row.percent_point // 25 - 1]
        assert row.in_range == (
            row.observed is not None and low <= row.observed <= high
        )
        assert row.success == all(in_range_flags[row[:2]])


def test_approx_distinct_rules(spark, data_dir):
    messages = run_sql(
        f"SELECT process_date, id, name, email, salary FROM {DECODED_MESSAGES}",
        data_dir,
    )
    messages_by_date = group_by_key(
        [message["process_date"] for message in messages], messages
    )
    result = table_checks.approx_distinct_rules(spark, data_dir).collect()
    assert len(result) == len(messages_by_date) * 4
    for row in result:
        assert_distinct_proportion(
            row,
            [
                message[row.column_name]
                for message in messages_by_date[row.process_date]
            ],
        )


def expected_observations(messages):
    """Return the expected observed value for each ``micro_batch_health`` rule, in rule order."""
    ages, salaries = (
        get_sorted_finite_values(message[name] for message in messages)
        for name in ("age", "salary")
    )
    role_counts = Counter(message["role"] for message in messages)
    row_count = len(messages)
    timestamp_pairs = sorted(
        (message["received_at"], message["sent_at"])
        for message in messages
        if message["sent_at"]
    )
    sent_at_groups = list(group_by_key(*zip(*timestamp_pairs)).values())
    return [
        *(
            row_count,
            9,
            ages[0],
            ages[-1],
            statistics.mean(salaries),
            sum(salaries),
            statistics.stdev(ages),
            statistics.median(salaries),
        ),
        [ages[math.ceil(quantile * len(ages)) - 1] for quantile in (0.25, 0.75)],
        sum(message["email"] is not None for message in messages) / row_count,
        count_distinct(message["id"] for message in messages) / row_count,
        len({(message["id"], message["transaction_date"]) for message in messages}),
        len(role_counts.keys() - {None}),
        len(role_counts.keys() & {"User", "Admin"}),
        len(role_counts.keys() - {None, *standard_roles()}),
        max(role_counts.values()),
        sum(
            min(current) < max(previous)
            for previous, current in zip(sent_at_groups, sent_at_groups[1:])
        ),
    ]


def test_compact_closed_dates(spark, odd_dir):
    result = upkeep.compact_closed_dates(spark, odd_dir).collect()
    counts_sql = "count(*) AS row_count, count(DISTINCT message_id) AS message_count, count(DISTINCT id) AS distinct_ids"
    expected = run_sql(
        f"SELECT layer, process_date, {counts_sql} FROM {VALIDATED_MESSAGES} GROUP BY ALL",
        odd_dir,
    )
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in result], expected
    )
    assert all(
        row.closed == (row.process_date < dt.date(2025, 3, 28)) for row in result
    )
    assert all(
        row.files_after == (1 if row.closed else row.files_before) for row in result
    )
    assert any(row.files_after < row.files_before for row in result)
