"""Table-level checks on whole tables and on their daily, hourly or per-file batches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, hour, inline, lit, sequence, to_date

from rowgate.functions.columns import explode_records
from rowgate.jobs.inputs import (
    GRANTS,
    MESSAGES,
    PAYMENTS,
    RECORDS,
    UPLOADS,
    read_decoded_messages,
    for_each_table,
    union_all,
)
from rowgate.operators.overlap import find_violating_values
from rowgate.plans.validation import judge_table, validate
from rowgate.profiles import PROFILE_FIELDS, standard_roles
from rowgate.rules import Rule, RuleSet, expect
from rowgate.sources.rule_files import packaged_rules
from rowgate.sources.tables import TableFolder, read_table

# Inclusive date range in which at least one message is expected every hour.
MONITORED_DAYS = ("2025-03-01", "2025-03-28")

# Baseline role distribution; all other roles make up the remaining 2%.
ROLE_SHARES = {
    "User": 0.39,
    "Dev": 0.24,
    "Analyst": 0.15,
    "Manager": 0.10,
    "Admin": 0.10,
}


def table_rule_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the whole records table against the table rules in the ``records_health`` rule file."""
    report_df = validate(
        read_table(spark, data_dir, RECORDS), packaged_rules("records_health")
    )
    return report_df.select("rule_no", "observed", "success")


def row_count_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check hourly message counts, including hours with no messages so that outages are detected."""
    by = ["batch_date", "batch_hour"]
    messages_df = (
        read_table(spark, data_dir, MESSAGES)
        .select(to_date("received_at"), hour("received_at"))
        .toDF(*by)
    )
    days_df = spark.range(1).select(
        explode(sequence(*(to_date(lit(day)) for day in MONITORED_DAYS)))
    )
    hours_df = days_df.selectExpr("*", "explode(sequence(0, 23))").toDF(*by)
    rules = RuleSet.named(
        usual=_build_between_rule("table_row_count", None, 1, 2000),
        five=expect("table_row_count_to_equal", value=5),
    )
    results_df = judge_table(messages_df, rules, by=by, expected_groups=hours_df)
    return results_df.selectExpr(
        *by, "row_count", "usual.success AS between_ok", "five.success AS equal_ok"
    )


def row_count_matches_other_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts between tables, and against distinct key counts to detect duplicates."""
    tables = TableFolder(spark, data_dir, [RECORDS, UPLOADS, GRANTS, PAYMENTS])
    records_df = tables[RECORDS]
    payments_df = tables[PAYMENTS]
    pairs = [
        (records_df, tables[UPLOADS]),
        (records_df, tables[GRANTS]),
        (payments_df, payments_df.select("payment_id").distinct()),
        (records_df, records_df.select("record_id").distinct()),
    ]
    rules = RuleSet.named(
        same=expect("table_row_count_to_equal_other_table", other_table_name="other")
    )
    return union_all(
        judge_table(df, rules, tables={"other": other_df}).selectExpr(
            f"{check_no} AS check_no", "row_count", "same.other_count", "same.success"
        )
        for check_no, (df, other_df) in enumerate(pairs)
    )


def schema_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the input table schemas before a run, without reading any rows."""
    rules = {
        "email_exists": expect("column_to_exist", "email"),
        "count_equals": expect("table_column_count_to_equal", value=12),
        "count_between": _build_between_rule("table_column_count", None, 9, 20),
        "ordered_list": expect(
            "table_columns_to_match_ordered_list",
            column_list=["record_id", "load_date", "sender", *PROFILE_FIELDS],
        ),
        "exact_set": expect(
            "table_columns_to_match_set",
            column_set=[*PROFILE_FIELDS, "updated_at", "file_name", "line_id"],
        ),
        "contains_set": expect(
            "table_columns_to_match_set", column_set=PROFILE_FIELDS, exact_match=False
        ),
    }

    def check_schema(rows: DataFrame) -> DataFrame:
        return _findings(rows.limit(0), ["rule_name"], rules).selectExpr(
            "rule_name",
            "size(`columns`) AS column_count",
            "`columns` AS observed_columns",
            "success",
        )

    return for_each_table(spark, data_dir, [RECORDS, UPLOADS, PAYMENTS], check_schema)


def numeric_statistic_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the min, max, mean, sum and standard deviation of gross pay, hours and FX rate per pay period."""
    upper_bounds = {"gross": 50000, "hours_worked": 250, "fx_rate": 3}
    rules = {
        (name, statistic): _build_between_rule(
            f"column_{statistic}",
            name,
            0,
            None if statistic == "sum" else upper_bounds[name],
        )
        for name, statistic in product(
            upper_bounds, ["min", "max", "mean", "sum", "stdev"]
        )
    }
    results_df = _findings(
        read_table(spark, data_dir, PAYMENTS),
        ["column_name", "statistic"],
        rules,
        by=["pay_period"],
    )
    return results_df.select(
        "pay_period", "column_name", "statistic", "observed", "success"
    )


def median_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the exact median age and salary of every daily load."""
    rules = {
        "age": _build_between_rule("column_median", "age", 35, 45),
        "salary": _build_between_rule("column_median", "salary", 4000, 5000),
    }
    results_df = _findings(
        read_table(spark, data_dir, RECORDS), ["column_name"], rules, by=["load_date"]
    )
    return results_df.select(
        "load_date", "column_name", "value_count", "observed", "success"
    )


def exact_quantile_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check five exact quantiles of all salaries against their expected ranges."""
    ranges = {
        5: (1000, 2000),
        25: (2500, 3500),
        50: (4000, 5000),
        75: (5500, 6500),
        95: (9000, 10000),
    }
    quantiles_df = _check_quantiles(
        read_table(spark, data_dir, RECORDS), {"salary": ranges}, relative_error=0
    )
    return quantiles_df.select("percent_point", "observed", "in_range", "success")


def approx_quantile_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check approximate age and salary quartiles for every daily load, using sketches built in a single scan."""
    ranges = {
        "age": {25: (30, 40), 50: (37, 47), 75: (45, 55)},
        "salary": {25: (2500, 3600), 50: (3900, 5000), 75: (5500, 6900)},
    }
    return _check_quantiles(
        read_table(spark, data_dir, RECORDS),
        ranges,
        relative_error=0.05,
        by=["load_date"],
    )


def distinct_count_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every daily load has low role cardinality and mostly distinct ids, names and emails."""
    rules = {}
    for name in ("id", "name", "role", "email"):
        count_range, proportion_range = (
            ((1, 5), (0, 0.05)) if name == "role" else ((20, 999999), (0.8, 1))
        )
        rules[f"{name}_count"] = _build_between_rule(
            "column_unique_value_count", name, *count_range
        )
        rules[f"{name}_share"] = _build_between_rule(
            "column_proportion_of_unique_values", name, *proportion_range
        )
    results_df = judge_table(
        read_table(spark, data_dir, RECORDS), RuleSet.named(**rules), by=["load_date"]
    )
    column_results = (
        {
            "column_name": name,
            "counted": col(f"{name}_count"),
            "share": col(f"{name}_share"),
        }
        for name in dict.fromkeys(rule.column for rule in rules.values())
    )
    return results_df.select("*", explode_records(column_results)).selectExpr(
        "load_date",
        "column_name",
        "row_count",
        "counted.distinct_count",
        "share.observed AS proportion",
        "counted.success AS count_ok",
        "share.success AS proportion_ok",
    )


def approx_distinct_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the approximate proportion of distinct ids, names, emails and salaries in each day's messages."""
    rules = {
        name: expect(
            "column_proportion_of_unique_values_to_be_between",
            name,
            min_value=0.75,
            approximate=True,
        )
        for name in ("id", "name", "email", "salary")
    }
    results_df = _findings(
        read_decoded_messages(spark, data_dir, *rules),
        ["column_name"],
        rules,
        by=["process_date"],
    )
    return results_df.selectExpr(
        "process_date",
        "column_name",
        "row_count",
        "distinct_count AS distinct_estimate",
        "observed AS proportion",
        "success",
    )


def non_null_proportion_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the non-null proportion of each profile field in each uploaded file."""
    sparse_column_ranges = {"extra_metadata": (0, 0.5), "null_col_placeholder": (0, 0)}
    rules = {
        name: _build_between_rule(
            "column_proportion_of_non_null_values",
            name,
            *sparse_column_ranges.get(name, (0.95, 1)),
        )
        for name in PROFILE_FIELDS
    }
    results_df = _findings(
        read_table(spark, data_dir, UPLOADS), ["column_name"], rules, by=["file_name"]
    )
    return results_df.selectExpr(
        "file_name",
        "column_name",
        "row_count",
        "non_null",
        "observed AS proportion",
        "success",
    )


def distinct_set_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distinct roles in each uploaded file with the standard roles."""
    rules = _build_distinct_set_rules("role", value_set=standard_roles())
    return judge_table(
        read_table(spark, data_dir, UPLOADS), rules, by=["file_name"]
    ).selectExpr(
        "file_name",
        "in_set.unexpected_count",
        "contains_set.missing_values AS missing_roles",
        *(f"{label}.success AS {label}" for label in rules.labels),
    )


def distinct_large_set_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity in both directions between payments and records, and between records and grants."""
    tables = TableFolder(spark, data_dir, [PAYMENTS, RECORDS, GRANTS])

    def compare_key_sets(
        check_name: str, key: str, actual: str, expected: str
    ) -> DataFrame:
        rules = _build_distinct_set_rules(
            key, value_set_from={"table": expected, "columns": [key]}
        )
        return judge_table(tables[actual], rules, tables=tables).selectExpr(
            f"'{check_name}' AS check_name",
            *(
                f"equals_set.{metric}_count"
                for metric in ("actual", "expected", "unexpected", "missing")
            ),
            *(f"{label}.success AS {label}" for label in rules.labels),
        )

    payment_results_df = compare_key_sets(
        "paid_records", "record_id", PAYMENTS, RECORDS
    )
    return payment_results_df.unionByName(
        compare_key_sets("granted_ids", "id", RECORDS, GRANTS)
    )


def set_rule_offending_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every unexpected or missing role and id, with its row count and first and last load dates."""
    records_df = read_table(spark, data_dir, RECORDS)
    tables = TableFolder(spark, data_dir, [GRANTS])
    rule_type = "column_distinct_values_to_equal_set"
    rules = RuleSet.named(
        known_roles=expect(rule_type, "role", value_set=standard_roles()),
        granted_ids=expect(
            rule_type, "id", value_set_from={"table": GRANTS, "columns": ["id"]}
        ),
    )
    violation_dfs = (
        find_violating_values(records_df, rule, "load_date", tables).select(
            lit(rule.label), "*"
        )
        for rule in rules
    )
    output_columns = (
        "check_name",
        "set_value",
        "kind",
        "row_count",
        "first_date",
        "last_date",
    )
    return union_all(df.toDF(*output_columns) for df in violation_dfs)


def most_common_value_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the most frequent role, email and metadata of every daily load are among the expected values."""
    expected = {
        "role": ["User", "Dev"],
        "email": ["", "none"],
        "extra_metadata": [None, "{}"],
    }
    rules = {
        name: expect("column_most_common_value_to_be_in_set", name, value_set=values)
        for name, values in expected.items()
    }
    results_df = _findings(
        read_table(spark, data_dir, RECORDS), ["column_name"], rules, by=["load_date"]
    )
    return results_df.select(
        "load_date", "column_name", "top_value", "top_count", "success"
    )


def compound_unique_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each candidate composite key is unique within its table."""
    candidate_keys = {
        MESSAGES: {"log_position": ["log_partition", "log_offset"]},
        RECORDS: {"id_and_date": ["id", "transaction_date"]},
        PAYMENTS: {
            "record_and_period": ["record_id", "pay_period"],
            "record_time_amount": ["record_id", "booked_at", "gross"],
        },
    }
    result_dfs = []
    for table, keys in candidate_keys.items():
        rules = {
            name: expect("compound_columns_to_be_unique", column_list=columns)
            for name, columns in keys.items()
        }
        result_dfs.append(
            _findings(read_table(spark, data_dir, table), ["check_name"], rules)
        )
    return union_all(result_dfs).selectExpr(
        "check_name", "row_count", "distinct_count AS observed", "success"
    )


def increasing_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the payroll run number and gross amount are non-decreasing by payment date and by booking time."""
    return _trends(
        read_table(spark, data_dir, PAYMENTS), "increasing", ["run_no", "gross"]
    ).drop("first_violation")


def decreasing_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the remaining budget and net amount are non-increasing by payment date and by booking time."""
    return _trends(
        read_table(spark, data_dir, PAYMENTS), "decreasing", ["budget_left", "net"]
    )


def increasing_per_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each record's running payment total is non-decreasing by payment date."""
    payments_df = read_table(spark, data_dir, PAYMENTS).where(
        "record_id IS NOT NULL AND transaction_date IS NOT NULL AND paid_to_date IS NOT NULL"
    )
    rules = RuleSet.named(
        rises=expect(
            "column_values_to_be_increasing",
            "paid_to_date",
            order_by="transaction_date",
        )
    )
    results_df = judge_table(payments_df, rules, by=["record_id"])
    return results_df.select(
        "record_id",
        "rises.step_count",
        "rises.violations",
        "rises.first_violation",
        "rises.success",
    )


def kl_divergence_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every daily load's role distribution for drift from the baseline, using KL divergence."""
    baseline = {
        "values": list(ROLE_SHARES),
        "weights": list(ROLE_SHARES.values()),
        "other_weight": 0.02,
    }
    drift_rule = expect(
        "column_kl_divergence_to_be_less_than",
        "role",
        partition_object=baseline,
        threshold=0.05,
    )
    rules = RuleSet.named(mix=drift_rule)
    results_df = judge_table(
        read_table(spark, data_dir, RECORDS), rules, by=["load_date"]
    )
    return results_df.selectExpr(
        "load_date", "mix.value_count", "mix.observed AS divergence", "mix.success"
    )


def _build_between_rule(
    statistic: str, name: str | None, low: float | None, high: float | None
) -> Rule:
    return expect(f"{statistic}_to_be_between", name, min_value=low, max_value=high)


def _findings(
    rows: DataFrame,
    key_columns: Sequence[str],
    rules: Mapping[Any, Rule],
    by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate rules that share a result schema, returning one row per group and key of ``rules``."""
    rule_set = RuleSet.of(rules.values())
    keyed_results = (
        {
            **dict(zip(key_columns, key if isinstance(key, tuple) else [key])),
            "finding": col(label),
        }
        for key, label in zip(rules, rule_set.labels)
    )
    results_df = judge_table(rows, rule_set, by=by).select(
        *by, "row_count", explode_records(keyed_results)
    )
    return results_df.select(*by, *key_columns, "row_count", "finding.*")


def _check_quantiles(
    rows: DataFrame,
    ranges: Mapping[str, Mapping[int, tuple[int, int]]],
    relative_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    rules = {
        name: expect(
            "column_quantile_values_to_be_between",
            name,
            quantile_ranges={
                "quantiles": [pct / 100 for pct in bounds],
                "value_ranges": list(bounds.values()),
            },
            relative_error=relative_error,
        )
        for name, bounds in ranges.items()
    }
    quantiles_df = (
        _findings(rows, ["column_name"], rules, by)
        .drop("observed")
        .select("*", inline("quantiles"))
    )
    return quantiles_df.selectExpr(
        *by,
        "column_name",
        "int(rint(quantile * 100)) AS percent_point",
        "value_count",
        "observed",
        "in_range",
        "success",
    )


def _build_distinct_set_rules(name: str, **expected: Any) -> RuleSet:
    return RuleSet.named(
        in_set=expect("column_distinct_values_to_be_in_set", name, **expected),
        contains_set=expect("column_distinct_values_to_contain_set", name, **expected),
        equals_set=expect("column_distinct_values_to_equal_set", name, **expected),
    )


def _trends(payments_df: DataFrame, direction: str, names: Sequence[str]) -> DataFrame:
    rules = {
        (name, order_column): expect(
            f"column_values_to_be_{direction}", name, order_by=order_column
        )
        for name, order_column in product(names, ["transaction_date", "booked_at"])
    }
    return _findings(payments_df, ["column_name", "order_column"], rules).selectExpr(
        "column_name",
        "order_column",
        "step_count",
        "violations",
        "date(first_violation) AS first_violation",
        "success",
    )
