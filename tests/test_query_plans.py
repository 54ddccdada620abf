"""Tests for physical plan properties that determine job performance on large tables."""

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql.functions import lit

from rowgate import Router, RuleSet, expect, validate
from rowgate.jobs import (
    learned_rules,
    message_decoding,
    quality_reports,
    row_checks,
    table_checks,
)
from rowgate.profiles import standard_rules
from rowgate.sources.tables import read_table


def get_final_plan(df):
    """Run the query and return its final physical plan, including any reuse by adaptive query execution."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def get_scanned_columns(plan):
    return sorted(
        sorted(re.findall(r"(\w+)#", names))
        for names in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    )


@pytest.fixture(scope="module")
def records(spark, sample_dir):
    return read_table(spark, sample_dir, "profile_records")


@pytest.mark.parametrize(
    "job",
    [
        row_checks.regex_rules,
        row_checks.pair_in_set_rule,
        message_decoding.decode_messages,
        quality_reports.score_under_null_policies,
    ],
)
def test_row_scoring_uses_one_scan_without_shuffles_or_python_udfs(
    spark, sample_dir, job
):
    plan = get_final_plan(job(spark, sample_dir))
    assert len(get_scanned_columns(plan)) == 1
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "job",
    [
        message_decoding.decode_messages,
        message_decoding.field_fault_report,
        message_decoding.payload_key_drift,
        table_checks.approx_distinct_rules,
        learned_rules.learned_batch_bounds,
    ],
)
def test_filters_do_not_reparse_json_payloads(spark, sample_dir, job):
    plan = get_final_plan(job(spark, sample_dir))
    assert len(get_scanned_columns(plan)) == 1
    assert not re.search(r"Filter .*from_json", plan)


def test_row_and_table_rules_share_one_column_pruned_scan(records):
    plan = get_final_plan(validate(records, standard_rules()))
    assert get_scanned_columns(plan) == [["age", "email", "id", "role", "salary"]]


def test_distinct_value_rules_share_one_scan(records):
    kinds = (
        "column_unique_value_count_to_be_between",
        "column_most_common_value_to_be_in_set",
    )
    plan = get_final_plan(
        validate(
            records,
            RuleSet.of(expect(kind, name) for kind in kinds for name in ("id", "age")),
        )
    )
    assert get_scanned_columns(plan) == [["age", "id"]]
    assert "Expand" not in plan


def test_report_join_reads_only_key_columns(records):
    rules = RuleSet.of(
        [
            expect("column_values_to_be_unique", "id"),
            expect("column_values_to_be_null", "name"),
        ]
    )
    assert get_scanned_columns(get_final_plan(validate(records, rules))) == [
        ["id"],
        ["id"],
        ["id"],
        ["name"],
    ]


def test_exact_quantiles_reuse_bucket_counts(records):
    plan = get_final_plan(
        validate(records, RuleSet.of([expect("column_median_to_be_between", "salary")]))
    )
    assert (
        get_scanned_columns(plan).count(["salary"]) <= 3 and "count(nanvl" not in plan
    )


def test_timestamp_trend_uses_two_hash_shuffles_and_no_range_partitioning(
    spark, sample_dir
):
    rules = RuleSet.of(
        [expect("column_values_to_be_increasing", "gross", order_by="booked_at")]
    )
    plan = get_final_plan(
        validate(read_table(spark, sample_dir, "salary_payments"), rules)
    )
    assert (
        plan.count("Exchange hashpartitioning") == 2 and "rangepartitioning" not in plan
    )


def test_single_date_report_uses_one_scan_and_matches_general_report(records, lake):
    process_date = dt.date(2025, 3, 1)
    router = Router(standard_rules(), lake)
    df = records.withColumn("process_date", lit(process_date))
    with router.scoring(df) as scored:
        general_df = router.report(scored, df.columns)
        single_date_df = router.report(scored, df.columns, process_date)
        assert len(get_scanned_columns(get_final_plan(single_date_df))) == 1
        assert set(single_date_df.select(general_df.columns).collect()) == set(
            general_df.collect()
        )
