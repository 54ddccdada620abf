"""DuckDB SQL reference queries for the ``table_checks`` jobs."""

from itertools import product

from rowgate.jobs.common_sql import (
    FIELD_LITERALS_SQL,
    FIELD_COLUMNS_SQL,
    ROLES,
    stdev,
    union,
)

TABLE_RULE_SUITE_SQL = f"""
WITH observations AS (
    SELECT count(*) AS row_count,
           [count(*), (SELECT count(*) FROM (DESCRIBE profile_records)), min(age), max(age), avg(salary), sum(salary),
            {stdev("age")}, count(DISTINCT role), count(DISTINCT id) / nullif(count(*), 0),
            count(email) / nullif(count(*), 0), count(DISTINCT role) FILTER (role IN ('User', 'Admin')),
            count(DISTINCT (id, transaction_date))]::DOUBLE[] AS figures
    FROM profile_records
)
SELECT rule_no::INT AS rule_no, observed, coalesce(observed BETWEEN low AND high, false) AS success
FROM (
    SELECT unnest(range(12)) AS rule_no, unnest(figures) AS observed,
           unnest([1000, 12, 0, -1e308, 1000, 0, 5, 1, 0.8, 0.99, 2, row_count]) AS low,
           unnest([1e308, 12, 18, 120, 10000, 'inf'::DOUBLE, 50, 5, 1, 1, 2, row_count]) AS high
    FROM observations
)
"""

ROW_COUNT_RULES_SQL = """
SELECT moment::DATE AS batch_date, hour(moment)::INT AS batch_hour, count(message_id) AS row_count,
       row_count BETWEEN 1 AND 2000 AS between_ok, row_count = 5 AS equal_ok
FROM (
    SELECT received_at AS moment, message_id FROM profile_messages
    UNION ALL
    SELECT unnest(range(TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-29', INTERVAL 1 HOUR)), NULL
)
GROUP BY 1, 2
"""

ROW_COUNT_MATCHES_OTHER_TABLE_SQL = """
SELECT *, row_count = other_count AS success
FROM (
    SELECT 0 AS check_no, count(*) AS row_count, (SELECT count(*) FROM profile_uploads) AS other_count
    FROM profile_records
    UNION ALL SELECT 1, count(*), (SELECT count(*) FROM role_grants) FROM profile_records
    UNION ALL SELECT 2, count(*), count(DISTINCT payment_id) FROM salary_payments
    UNION ALL SELECT 3, count(*), count(DISTINCT record_id) FROM profile_records
)
"""

SCHEMA_RULES_SQL = f"""
SELECT table_name, len(names)::INT AS column_count, names AS observed_columns,
       unnest(['email_exists', 'count_equals', 'count_between', 'ordered_list', 'exact_set', 'contains_set'])
           AS rule_name,
       unnest([list_contains(names, 'email'), len(names) = 12, len(names) BETWEEN 9 AND 20,
               names = ['record_id', 'load_date', 'sender', {FIELD_LITERALS_SQL}],
               list_sort(names) = list_sort([{FIELD_LITERALS_SQL}, 'updated_at', 'file_name', 'line_id']),
               list_has_all(names, [{FIELD_LITERALS_SQL}])]) AS success
FROM (
    SELECT table_name, list(column_name ORDER BY ordinal_position) AS names
    FROM information_schema.columns
    WHERE table_name IN ('profile_records', 'profile_uploads', 'salary_payments')
    GROUP BY table_name
)
"""

NUMERIC_STATISTIC_RULES_SQL = f"""
WITH numbers AS (
    SELECT pay_period, unnest(['gross', 'hours_worked', 'fx_rate']) AS column_name, unnest([50000, 250, 3]) AS high,
           unnest([gross::DOUBLE, hours_worked::DOUBLE, fx_rate::DOUBLE]) AS number
    FROM salary_payments
), observations AS (
    SELECT pay_period, column_name, high, unnest(['min', 'max', 'mean', 'sum', 'stdev']) AS statistic,
           unnest([min(number), max(number), avg(number), sum(number), {stdev("number")}]) AS observed
    FROM numbers GROUP BY pay_period, column_name, high
)
SELECT pay_period, column_name, statistic, observed,
       coalesce(observed BETWEEN 0 AND if(statistic = 'sum', 'inf'::DOUBLE, high), false) AS success
FROM observations
"""

MEDIAN_RULE_SQL = """
WITH numbers AS (
    SELECT load_date, unnest(['age', 'salary']) AS column_name, unnest([age::DOUBLE, salary]) AS number
    FROM profile_records
), sorted AS (
    SELECT load_date, column_name, count(*) FILTER (NOT isnan(number)) AS value_count,
           list(number ORDER BY number) FILTER (NOT isnan(number)) AS ascending
    FROM numbers GROUP BY ALL
)
SELECT load_date, column_name, value_count,
       (ascending[(value_count + 1) // 2] + ascending[value_count // 2 + 1]) / 2 AS observed,
       coalesce(if(column_name = 'age', observed BETWEEN 35 AND 45, observed BETWEEN 4000 AND 5000), false) AS success
FROM sorted
"""

EXACT_QUANTILE_RULE_SQL = """
WITH ranked AS (
    SELECT salary, row_number() OVER (ORDER BY salary) AS place, count(*) OVER () AS n
    FROM profile_records WHERE NOT isnan(salary)
), points AS (
    SELECT percent_point, salary AS observed, coalesce(salary BETWEEN low AND high, false) AS in_range
    FROM (VALUES (5, 1000, 2000), (25, 2500, 3500), (50, 4000, 5000), (75, 5500, 6500), (95, 9000, 10000))
         AS ranges (percent_point, low, high)
    LEFT JOIN ranked ON place = (percent_point * n + 99) // 100
)
SELECT *, bool_and(in_range) OVER () AS success FROM points
"""

DISTINCT_COUNT_RULES_SQL = """
SELECT load_date, column_name, count(*) AS row_count, count(DISTINCT text) AS distinct_count,
       distinct_count / row_count AS proportion,
       if(column_name = 'role', distinct_count BETWEEN 1 AND 5, distinct_count BETWEEN 20 AND 999999) AS count_ok,
       if(column_name = 'role', proportion <= 0.05, proportion >= 0.8) AS proportion_ok
FROM (
    SELECT load_date, unnest(['id', 'name', 'role', 'email']) AS column_name, unnest([id, name, role, email]) AS text
    FROM profile_records
)
GROUP BY load_date, column_name
"""

NON_NULL_PROPORTION_RULE_SQL = f"""
SELECT file_name, column_name, count(*) AS row_count, count(text) AS non_null, non_null / row_count AS proportion,
       CASE column_name WHEN 'null_col_placeholder' THEN proportion = 0 WHEN 'extra_metadata' THEN proportion <= 0.5
                        ELSE proportion >= 0.95 END AS success
FROM (SELECT file_name, unnest([{FIELD_LITERALS_SQL}]) AS column_name, unnest([{FIELD_COLUMNS_SQL}]) AS text FROM profile_uploads)
GROUP BY file_name, column_name
"""

DISTINCT_SET_RULES_SQL = f"""
SELECT file_name, unexpected_count, missing_roles, unexpected_count = 0 AS in_set,
       len(missing_roles) = 0 AS contains_set, in_set AND contains_set AS equals_set
FROM (
    SELECT file_name, unexpected_count,
           list_sort([wanted FOR wanted IN [{ROLES}] IF NOT list_contains(roles, wanted)]) AS missing_roles
    FROM (
        SELECT file_name, list(role) AS roles,
               count(*) FILTER (role IS NULL OR role NOT IN ({ROLES})) AS unexpected_count
        FROM (SELECT DISTINCT file_name, role FROM profile_uploads) GROUP BY file_name
    )
)
"""


def _set_sizes(
    check_name: str, key: str, actual_table: str, expected_table: str
) -> str:
    actual = f"SELECT DISTINCT {key} FROM {actual_table}"
    expected = f"SELECT DISTINCT {key} FROM {expected_table} WHERE {key} IS NOT NULL"
    return f"""
    SELECT '{check_name}' AS check_name,
           (SELECT count(*) FROM ({actual})) AS actual_count, (SELECT count(*) FROM ({expected})) AS expected_count,
           (SELECT count(*) FROM ({actual} EXCEPT {expected})) AS unexpected_count,
           (SELECT count(*) FROM ({expected} EXCEPT {actual})) AS missing_count"""


DISTINCT_LARGE_SET_RULES_SQL = f"""
SELECT *, unexpected_count = 0 AS in_set, missing_count = 0 AS contains_set, in_set AND contains_set AS equals_set
FROM ({_set_sizes("paid_records", "record_id", "salary_payments", "profile_records")}
      UNION ALL {_set_sizes("granted_ids", "id", "profile_records", "role_grants")})
"""

MOST_COMMON_VALUE_RULE_SQL = """
SELECT load_date, column_name, text AS top_value, count(*) AS top_count,
       CASE column_name WHEN 'role' THEN coalesce(text IN ('User', 'Dev'), false)
                        WHEN 'email' THEN coalesce(text IN ('', 'none'), false)
                        ELSE coalesce(text = '{}', true) END AS success
FROM (
    SELECT load_date, unnest(['role', 'email', 'extra_metadata']) AS column_name,
           unnest([role, email, extra_metadata]) AS text
    FROM profile_records
)
GROUP BY load_date, column_name, text
QUALIFY row_number() OVER (PARTITION BY load_date, column_name ORDER BY count(*) DESC, text NULLS FIRST) = 1
"""

COMPOUND_UNIQUE_RULE_SQL = union(
    f"SELECT '{check_name}' AS check_name, count(*) AS row_count, count(DISTINCT ({key_columns})) AS observed,"
    f" observed = row_count AS success FROM {table}"
    for check_name, key_columns, table in [
        ("log_position", "log_partition, log_offset", "profile_messages"),
        ("id_and_date", "id, transaction_date", "profile_records"),
        ("record_and_period", "record_id, pay_period", "salary_payments"),
        ("record_time_amount", "record_id, booked_at, gross", "salary_payments"),
    ]
)


def _trends(columns: list[str], violation_condition: str) -> str:
    return union(
        f"""
        SELECT '{column}' AS column_name, '{order_column}' AS order_column, count(*) AS step_count,
               count(*) FILTER (broken) AS violations, (min(step) FILTER (broken))::DATE AS first_violation,
               violations = 0 AS success
        FROM (
            SELECT step, {violation_condition} AS broken
            FROM (SELECT {order_column} AS step, min({column}) AS low, max({column}) AS high
                  FROM salary_payments WHERE {column} IS NOT NULL GROUP BY step)
            WINDOW in_order AS (ORDER BY step NULLS FIRST)
        )"""
        for column, order_column in product(columns, ["transaction_date", "booked_at"])
    )


INCREASING_RULE_SQL = f"""
SELECT * EXCLUDE (first_violation) FROM ({_trends(["run_no", "gross"], "low < lag(high) OVER in_order")})
"""

DECREASING_RULE_SQL = _trends(["budget_left", "net"], "high > lag(low) OVER in_order")

INCREASING_PER_PROFILE_SQL = """
SELECT record_id, count(*) AS step_count, count(*) FILTER (broken) AS violations,
       min(transaction_date) FILTER (broken) AS first_violation, violations = 0 AS success
FROM (
    SELECT record_id, transaction_date,
           min(paid_to_date) < lag(max(paid_to_date)) OVER (PARTITION BY record_id ORDER BY transaction_date) AS broken
    FROM salary_payments
    WHERE record_id IS NOT NULL AND transaction_date IS NOT NULL AND paid_to_date IS NOT NULL
    GROUP BY record_id, transaction_date
)
GROUP BY record_id
"""

KL_DIVERGENCE_RULE_SQL = f"""
WITH counts AS (
    SELECT load_date, if(role IN ({ROLES}), role, NULL) AS known_role, count(role) AS n
    FROM profile_records GROUP BY ALL
), shares AS (
    SELECT load_date, n, nullif(n, 0) / sum(n) OVER (PARTITION BY load_date) AS p,
           CASE known_role WHEN 'User' THEN 0.39 WHEN 'Dev' THEN 0.24 WHEN 'Analyst' THEN 0.15
                           WHEN 'Manager' THEN 0.10 WHEN 'Admin' THEN 0.10 ELSE 0.02 END AS q
    FROM counts
)
SELECT load_date, sum(n)::BIGINT AS value_count, sum(p * ln(p / q)) AS divergence,
       coalesce(divergence < 0.05, false) AS success
FROM shares GROUP BY load_date
"""

SET_RULE_OFFENDING_VALUES_SQL = union(
    f"""
    SELECT '{check_name}' AS check_name, {column} AS set_value, 'unexpected' AS kind, count(*) AS row_count,
           min(load_date) AS first_date, max(load_date) AS last_date
    FROM profile_records WHERE ({column} IN ({expected})) IS NOT TRUE GROUP BY {column}
    UNION ALL SELECT '{check_name}', *, 'missing', 0, NULL, NULL FROM ({expected} EXCEPT SELECT {column} FROM profile_records)
    """
    for check_name, column, expected in [
        ("known_roles", "role", f"SELECT unnest([{ROLES}])"),
        ("granted_ids", "id", "SELECT id FROM role_grants WHERE id IS NOT NULL"),
    ]
)
