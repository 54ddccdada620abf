"""Row-level checks on the input tables. Each job returns one row per input row, with a result column per rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowgate.jobs.inputs import BLOCKED_EMAILS, GRANTS, PAYMENTS, RECORDS, UPLOADS
from rowgate.operators.scoring import add_verdicts
from rowgate.rules import Rule, RuleSet, expect
from rowgate.sources.tables import TableFolder, read_table

# Valid (country, currency) pairs for payments.
COUNTRY_CURRENCIES = (
    ("Avrenia", "AVK"),
    ("Borvath", "BVT"),
    ("Celmora", "UNX"),
    ("Dunvel", "UNX"),
    ("Eskarth", "EKR"),
    ("Fyrland", "FYM"),
)

LOWER_CASE_UUID = "^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"

_ROW_KEYS = {RECORDS: "record_id", UPLOADS: "line_id", PAYMENTS: "payment_id"}


def null_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each record's required fields are not null and its reserved fields are null."""
    return _verdicts(
        spark,
        data_dir,
        RECORDS,
        name_present=expect("column_values_to_not_be_null", "name"),
        date_present=expect("column_values_to_not_be_null", "transaction_date"),
        placeholder_null=expect("column_values_to_be_null", "null_col_placeholder"),
        metadata_null=expect("column_values_to_be_null", "extra_metadata"),
    )


def castable_type_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each uploaded row's age and salary can be cast to numeric types."""
    return _verdicts(
        spark,
        data_dir,
        UPLOADS,
        age_is_integer=expect("column_values_to_be_of_type", "age", type="IntegerType"),
        salary_is_double=expect(
            "column_values_to_be_of_type", "salary", type="DoubleType"
        ),
        age_in_type_list=expect(
            "column_values_to_be_in_type_list",
            "age",
            type_list=["IntegerType", "DoubleType"],
        ),
    )


def json_parseable_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each record's metadata can be parsed as JSON downstream."""
    return _verdicts(
        spark,
        data_dir,
        RECORDS,
        parseable=expect("column_values_to_be_json_parseable", "extra_metadata"),
    )


def range_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each payment's numeric values, transaction date and pay period are within range."""
    rule_type = "column_values_to_be_between"
    return _verdicts(
        spark,
        data_dir,
        PAYMENTS,
        gross_ok=expect(rule_type, "gross", min_value=0, max_value=50000),
        hours_ok=expect(rule_type, "hours_worked", max_value=250),
        rate_ok=expect(rule_type, "fx_rate", min_value=0.25),
        date_ok=expect(
            rule_type,
            "transaction_date",
            min_value="2024-04-01",
            max_value="2025-01-31",
        ),
        period_ok=expect(
            rule_type, "pay_period", min_value="2024-06", max_value="2024-12"
        ),
    )


def value_set_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each record's role and age against small allowlists and blocklists.

    As with SQL ``NOT IN``, a null in a blocklist makes the result null for every unlisted value.
    """
    not_in_set = "column_values_to_not_be_in_set"
    return _verdicts(
        spark,
        data_dir,
        RECORDS,
        role_privileged=expect(
            "column_values_to_be_in_set", "role", value_set=["Admin", "Manager"]
        ),
        role_not_banned=expect(
            not_in_set, "role", value_set=["Intern", "Contractor", ""]
        ),
        age_not_sentinel=expect(not_in_set, "age", value_set=[0, 200, 999]),
        role_not_in_null_set=expect(not_in_set, "role", value_set=["Intern", None]),
    )


def in_large_set_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each record's id exists in the grants table, which is as large as the records table."""
    rule = expect(
        "column_values_to_be_in_set",
        "id",
        value_set_from={"table": GRANTS, "columns": ["id"]},
    )
    return _verdicts(spark, data_dir, RECORDS, keep=["id"], id_known=rule)


def not_in_large_set_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each uploaded email is absent from the blocklist table, which grows over time."""
    blocklist_source = {"table": BLOCKED_EMAILS, "columns": ["email"]}
    rule = expect(
        "column_values_to_not_be_in_set", "email", value_set_from=blocklist_source
    )
    return _verdicts(spark, data_dir, UPLOADS, keep=["email"], email_allowed=rule)


def regex_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each record's id, name and email against allowed and blocked regex patterns."""
    blocked_email_patterns = ["^noreply@", "^postmaster@", "[;%]"]
    return _verdicts(
        spark,
        data_dir,
        RECORDS,
        id_matches=expect("column_values_to_match_regex", "id", regex=LOWER_CASE_UUID),
        name_avoids=expect("column_values_to_not_match_regex", "name", regex="[0-9]"),
        email_matches_any=expect(
            "column_values_to_match_regex_list",
            "email",
            regex_list=[r"\.example$", r"\.test$"],
        ),
        email_avoids_all=expect(
            "column_values_to_not_match_regex_list",
            "email",
            regex_list=blocked_email_patterns,
        ),
    )


def like_pattern_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each record's email, name and sender against allowed and blocked SQL ``LIKE`` patterns."""
    allowed_senders = ["web-%", "mobile-%", "hr-___"]
    blocked_names = [" %", "% ", r"%\_%", r"%\%%"]
    return _verdicts(
        spark,
        data_dir,
        RECORDS,
        email_fits=expect(
            "column_values_to_match_like_pattern", "email", like_pattern="%_@_%._%"
        ),
        name_avoids=expect(
            "column_values_to_not_match_like_pattern", "name", like_pattern="Test %"
        ),
        sender_fits_any=expect(
            "column_values_to_match_like_pattern_list",
            "sender",
            like_pattern_list=allowed_senders,
        ),
        name_avoids_all=expect(
            "column_values_to_not_match_like_pattern_list",
            "name",
            like_pattern_list=blocked_names,
        ),
    )


def length_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the string length of each record's name, metadata and id."""
    length_between = "column_value_lengths_to_be_between"
    return _verdicts(
        spark,
        data_dir,
        RECORDS,
        name_length_ok=expect(length_between, "name", min_value=2, max_value=19),
        metadata_length_ok=expect(
            length_between, "extra_metadata", min_value=2, max_value=99999
        ),
        id_length_ok=expect("column_value_lengths_to_equal", "id", value=36),
    )


def date_format_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each uploaded row's date and timestamp match a strftime format and are valid calendar values."""
    rule_type = "column_values_to_match_strftime_format"
    return _verdicts(
        spark,
        data_dir,
        UPLOADS,
        date_is_iso=expect(rule_type, "transaction_date", strftime_format="%Y-%m-%d"),
        date_is_day_first=expect(
            rule_type, "transaction_date", strftime_format="%d/%m/%Y"
        ),
        updated_is_standard=expect(
            rule_type, "updated_at", strftime_format="%Y-%m-%d %H:%M:%S"
        ),
    )


def timestamp_parseable_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each uploaded row's transaction date and update time parse as ISO-like timestamps."""
    return _verdicts(
        spark,
        data_dir,
        UPLOADS,
        date_parseable=expect(
            "column_values_to_be_dateutil_parseable", "transaction_date"
        ),
        updated_parseable=expect(
            "column_values_to_be_dateutil_parseable", "updated_at"
        ),
    )


def pair_greater_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each payment's gross exceeds its net and that it was settled after it was booked."""
    rule_type = "column_pair_values_a_to_be_greater_than_b"
    return _verdicts(
        spark,
        data_dir,
        PAYMENTS,
        gross_above_net=expect(rule_type, "gross", column_B="net"),
        gross_at_least_net=expect(rule_type, "gross", column_B="net", or_equal=True),
        settled_after_booked=expect(rule_type, "settled_at", column_B="booked_at"),
    )


def pair_equal_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each payment's currency with its payout currency, using both standard and null-safe equality."""
    rule_type = "column_pair_values_to_be_equal"
    return _verdicts(
        spark,
        data_dir,
        PAYMENTS,
        same_currency=expect(rule_type, "currency", column_B="payout_currency"),
        same_currency_null_safe=expect(
            rule_type, "currency", column_B="payout_currency", null_safe=True
        ),
    )


def pair_in_set_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each payment has a valid (country, currency) pair."""
    rule = expect(
        "column_pair_values_to_be_in_set",
        "country",
        column_B="currency",
        value_set=COUNTRY_CURRENCIES,
    )
    return _verdicts(spark, data_dir, PAYMENTS, pair_ok=rule)


def pair_in_large_set_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each record's (id, role) pair exists in the grants table."""
    grants_source = {"table": GRANTS, "columns": ["id", "role"]}
    rule = expect(
        "column_pair_values_to_be_in_set",
        "id",
        column_B="role",
        value_set_from=grants_source,
    )
    return _verdicts(spark, data_dir, RECORDS, role_granted=rule)


def unique_within_record_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each payment was entered, checked and released by three different clerks."""
    clerk_columns = ["entered_by", "checked_by", "released_by"]
    rule = expect(
        "select_column_values_to_be_unique_within_record", column_list=clerk_columns
    )
    return _verdicts(spark, data_dir, PAYMENTS, clerks_differ=rule)


def unique_values_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the id and email of every record are each unique across the table."""
    return _verdicts(
        spark,
        data_dir,
        RECORDS,
        id_unique=expect("column_values_to_be_unique", "id"),
        email_unique=expect("column_values_to_be_unique", "email"),
    )


def _verdicts(
    spark: SparkSession,
    data_dir: str,
    table: str,
    keep: Sequence[str] = (),
    **rules: Rule,
) -> DataFrame:
    lookup_tables = TableFolder(spark, data_dir, [GRANTS, BLOCKED_EMAILS])
    validated_df = add_verdicts(
        read_table(spark, data_dir, table), RuleSet.named(**rules), lookup_tables
    )
    return validated_df.select(_ROW_KEYS[table], *keep, *rules)
