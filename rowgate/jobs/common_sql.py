"""DuckDB SQL fragments shared by the reference queries that the jobs are tested against."""

from rowgate.profiles import PROFILE_FIELDS

FIELD_COLUMNS_SQL = ", ".join(PROFILE_FIELDS)
FIELD_LITERALS_SQL = ", ".join(f"'{name}'" for name in PROFILE_FIELDS)

# Java's "$" also matches before a trailing line terminator; DuckDB's does not.
JAVA_END_ANCHOR = r"(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$"
STANDARD_EMAIL_PATTERN = (
    r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+" + JAVA_END_ANCHOR
)
EMAIL_DETECTION_PATTERN = (
    r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}" + JAVA_END_ANCHOR
)

ROLES = "'Admin', 'User', 'Dev', 'Manager', 'Analyst'"

PAYLOAD_OBJECTS = """(
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object
    FROM (SELECT *, received_at::DATE AS process_date, try(decode(payload)) AS text FROM profile_messages)
)"""

DECODED_MESSAGES = f"""(
    SELECT * EXCLUDE (text, object),
           object ->> '$.id' AS id,
           object ->> '$.name' AS name,
           CASE WHEN json_type(object, '$.age') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(object ->> '$.age' AS INTEGER) END AS age,
           object ->> '$.role' AS role,
           CASE WHEN json_type(object, '$.salary') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(object ->> '$.salary' AS DOUBLE) END AS salary,
           object ->> '$.email' AS email,
           object ->> '$.transaction_date' AS transaction_date,
           object ->> '$.extra_metadata' AS extra_metadata,
           object ->> '$.null_col_placeholder' AS null_col_placeholder
    FROM {PAYLOAD_OBJECTS}
)"""

VALID_UNDER_REVISED_RULES = (
    "coalesce(rule_0 AND age BETWEEN 18 AND 60 AND rule_3 AND rule_4"
    f" AND role IN ({ROLES}, 'Administrator', 'Intern', 'Contractor'), false)"
)


def judged(profiles_sql: str) -> str:
    """Build a subquery that adds the five standard rule results and the derived score, status and layer."""
    return f"""(
    SELECT *,
           id IS NOT NULL AS rule_0,
           age BETWEEN 0 AND 120 AS rule_1,
           role IN ({ROLES}) AS rule_2,
           salary BETWEEN 0 AND 1000000 AS rule_3,
           regexp_matches(email, '{STANDARD_EMAIL_PATTERN}') AS rule_4,
           [rule_0, rule_1, rule_2, rule_3, rule_4] AS verdict_list,
           (rule_0::INT + rule_1::INT + rule_2::INT + rule_3::INT + rule_4::INT) / 5 AS score,
           coalesce(score = 1, false) AS valid,
           if(valid, 'VALID', 'INVALID') AS status,
           if(valid, 'silver', 'quarantine') AS layer
    FROM {profiles_sql}
)"""


def rule_counts(validated_sql: str, group_by: str) -> str:
    """Build a subquery that counts ``total`` and ``passed`` rows per group and standard rule."""
    return f"""(
    SELECT {group_by}, rule_no, count(*) AS total, count(*) FILTER (verdict) AS passed
    FROM (SELECT {group_by}, unnest([0, 1, 2, 3, 4]) AS rule_no, unnest(verdict_list) AS verdict FROM {validated_sql})
    GROUP BY ALL
)"""


def routed(validated_sql: str, key: str) -> str:
    """Build a query for the combined contents of the silver and quarantine layers."""
    result_columns = ", ".join(
        f"if(valid, NULL, rule_{rule_no}) AS rule_{rule_no}" for rule_no in range(5)
    )
    return f"SELECT {key}, layer, process_date, {FIELD_COLUMNS_SQL}, {result_columns}, score, status FROM {validated_sql}"


def finite_or_null(expr: str) -> str:
    return f"if(isfinite({expr}::DOUBLE), {expr}::DOUBLE, NULL)"


def stdev(expr: str) -> str:
    """Build a sample standard deviation expression that returns NaN instead of raising on infinite values."""
    return (
        f"CASE WHEN count({expr}) > 1 AND count({expr}) > count({finite_or_null(expr)}) THEN 'NaN'::DOUBLE"
        f" ELSE stddev_samp({finite_or_null(expr)}) END"
    )


def union(queries) -> str:
    return "\nUNION ALL BY NAME\n".join(f"({query})" for query in queries)


VALIDATED_RECORDS = judged("profile_records")
VALIDATED_MESSAGES = judged(DECODED_MESSAGES)

TEXT_COLUMNS = {
    "profile_records": [
        "sender",
        *(name for name in PROFILE_FIELDS if name not in ("age", "salary")),
    ],
    "profile_uploads": ["file_name", *PROFILE_FIELDS, "updated_at"],
    "salary_payments": "pay_period country currency payout_currency entered_by checked_by released_by".split(),
    "role_grants": ["id", "role"],
    "blocked_emails": ["email", "reason"],
}

NUMERIC_COLUMNS = {
    "profile_records": ["record_id", "age", "salary"],
    "profile_uploads": ["line_id"],
    "salary_payments": "payment_id record_id run_no gross net paid_to_date budget_left hours_worked fx_rate".split(),
}


def cells(
    table: str,
    source: str | None = None,
    keep: str = "",
    names: list[str] | None = None,
) -> str:
    """Build a subquery unpivoting text and numeric columns to ``column_name``, ``is_number``, ``text``, ``number``."""
    queries = []
    for column in names or [*TEXT_COLUMNS[table], *NUMERIC_COLUMNS.get(table, [])]:
        is_numeric = column in NUMERIC_COLUMNS.get(table, [])
        queries.append(
            f"SELECT {keep} '{table}' AS table_name, '{column}' AS column_name, {is_numeric} AS is_number,"
            f" {column in TEXT_COLUMNS[table]} AS is_text, {column}::VARCHAR AS text,"
            f" {column if is_numeric else 'NULL'}::DOUBLE AS number FROM {source or table}"
        )
    return f"({union(queries)})"
