"""DuckDB reference queries for the ``learned_rules`` jobs."""

from rowgate.jobs.common_sql import (
    DECODED_MESSAGES,
    EMAIL_DETECTION_PATTERN,
    VALIDATED_RECORDS,
    TEXT_COLUMNS,
    cells,
    finite_or_null,
    union,
)
from rowgate.profiles import PROFILE_FIELDS


def _three_sigma_range(expr: str) -> str:
    value = finite_or_null(expr)
    return f"""if(min({value}) = max({value}), 0, 1) * stddev_samp({value}) AS deviation,
           if(min({value}) >= 0 AND avg({value}) < 3 * deviation, 0, avg({value}) - 3 * deviation) AS min_value,
           avg({value}) + 3 * deviation AS max_value"""


def _suggestions(unpivoted_sql: str) -> str:
    """Build a subquery with one row per column and suggested rule kind, including the column's statistics."""
    return f"""(
    SELECT *, unnest([kind FOR kind IN [
               if(null_count / row_count < 0.05, 'not_null', NULL),
               if(different = row_count AND row_count > 1, 'unique', NULL),
               if(different BETWEEN 1 AND 19 AND different / row_count < 0.05, 'value_set', NULL),
               if(deviation > 0, 'range', NULL),
               if(is_number OR is_text, 'type_check', NULL),
               if(is_text AND addresses / nullif(row_count - null_count, 0) >= 0.8, 'email_format', NULL)
           ] IF kind IS NOT NULL]) AS kind
    FROM (
        SELECT column_name, is_number, is_text, count(*) AS row_count, count(*) - count(text) AS null_count,
               count(DISTINCT text) AS different, list_sort(list(DISTINCT text) FILTER (text IS NOT NULL))[:20] AS seen,
               count(*) FILTER (regexp_matches(text, '{EMAIL_DETECTION_PATTERN}')) AS addresses, {_three_sigma_range("number")}
        FROM {unpivoted_sql} GROUP BY column_name, is_number, is_text
    )
)"""


_CHECKED_AND_FAILED_COUNTS = """count(*) FILTER (kind = 'not_null' OR text IS NOT NULL) AS checked,
       count(*) FILTER (CASE kind WHEN 'not_null' THEN text IS NULL WHEN 'value_set' THEN NOT list_contains(seen, text)
                                  WHEN 'range' THEN number NOT BETWEEN min_value AND max_value END) AS failed"""

SUGGEST_RULE_SUITE_SQL = f"""
SELECT column_name, kind,
       CASE WHEN kind IN ('not_null', 'unique') THEN if(null_count = 0, 1, 0.95)::DOUBLE END AS mostly,
       if(kind = 'range', min_value, NULL) AS min_value, if(kind = 'range', max_value, NULL) AS max_value,
       CASE WHEN kind = 'value_set' THEN seen
            WHEN kind = 'type_check' AND is_text THEN ['StringType', 'str', 'object']
            WHEN kind = 'type_check'
                 THEN ['IntegerType', 'LongType', 'DoubleType', 'FloatType', 'int', 'float', 'int64', 'float64']
       END AS allowed
FROM {_suggestions(cells("profile_records", names=["record_id", "load_date", "sender", *PROFILE_FIELDS]))}
"""

_CATEGORY_TABLES = (
    "profile_uploads",
    "salary_payments",
    "role_grants",
    "blocked_emails",
)

SUGGEST_VALUE_SETS_SQL = f"""
SELECT table_name, column_name, text AS allowed_value, count(*) AS row_count
FROM ({union(f"FROM {cells(table, names=TEXT_COLUMNS[table])}" for table in _CATEGORY_TABLES)})
GROUP BY table_name, column_name, text
WINDOW whole AS (PARTITION BY table_name, column_name)
QUALIFY text IS NOT NULL AND count(text) OVER whole < 20 AND count(text) OVER whole / sum(count(*)) OVER whole < 0.05
"""

SUGGESTED_RULES_SELF_CHECK_SQL = f"""
WITH payment_cells AS {cells("salary_payments")}
SELECT column_name, kind, if(kind = 'not_null' AND null_count > 0, 0.95, 1)::DOUBLE AS mostly, {_CHECKED_AND_FAILED_COUNTS},
       (checked - failed) / checked >= mostly AS success
FROM {_suggestions("payment_cells")} JOIN payment_cells USING (column_name)
WHERE kind IN ('not_null', 'unique', 'value_set', 'range')
GROUP BY column_name, kind, null_count
"""

REFINED_RANGE_SUGGESTION_SQL = f"""
WITH RECURSIVE numbers AS (
    SELECT column_name, {finite_or_null("number")} AS number
    FROM (FROM {cells("profile_records", names=["age", "salary"])}
          UNION ALL FROM {cells("salary_payments", names=["gross", "hours_worked"])})
), kept_after (cuts, column_name, number) AS (
    SELECT 0, column_name, number FROM numbers WHERE number IS NOT NULL
    UNION ALL
    SELECT cuts + 1, column_name, number
    FROM (
        SELECT *, abs(number - avg(number) OVER series) > 3 * stddev_samp(number) OVER series
                  AND min(number) OVER series < max(number) OVER series AS outside
        FROM kept_after WHERE cuts < 50 WINDOW series AS (PARTITION BY column_name)
    )
    QUALIFY NOT outside AND bool_or(outside) OVER (PARTITION BY column_name)
), last_kept AS (
    SELECT column_name, cuts, count(*) AS kept, {_three_sigma_range("number")}
    FROM kept_after GROUP BY column_name, cuts QUALIFY cuts = max(cuts) OVER (PARTITION BY column_name)
)
SELECT column_name, coalesce(cuts, 0) AS rounds, coalesce(kept, 0) AS kept,
       coalesce((SELECT count(number) FROM numbers n WHERE n.column_name = c.column_name) - kept, 0) AS dropped,
       min_value, max_value
FROM (SELECT unnest(['age', 'salary', 'gross', 'hours_worked']) AS column_name) c
LEFT JOIN last_kept USING (column_name)
"""

LEARNED_RULES_ON_NEW_MESSAGES_SQL = f"""
WITH decoded AS MATERIALIZED {DECODED_MESSAGES}
SELECT process_date, column_name, kind, {_CHECKED_AND_FAILED_COUNTS}
FROM {_suggestions(cells("profile_records", names=list(PROFILE_FIELDS)))} learned
JOIN {cells("profile_records", "decoded", "process_date,", list(PROFILE_FIELDS))} USING (column_name)
WHERE kind IN ('not_null', 'range') OR (kind = 'value_set' AND learned.is_text)
GROUP BY process_date, column_name, kind
"""

LEARNED_RANGES_PER_ROLE_SQL = f"""
WITH ranges AS (SELECT role, {_three_sigma_range("salary")} FROM {VALIDATED_RECORDS} WHERE valid GROUP BY role)
SELECT message_id, role, salary, min_value, max_value, salary BETWEEN min_value AND max_value AS in_range
FROM {DECODED_MESSAGES} LEFT JOIN (FROM ranges WHERE deviation > 0) USING (role)
"""


def _daily_metrics(profiles_sql: str, date_column: str) -> str:
    return f"""(
    SELECT {date_column}, unnest(['row_count', 'salary_mean', 'email_share', 'unique_id_share']) AS metric,
           unnest([count(*), avg({finite_or_null("salary")}), count(email) / count(*), count(DISTINCT id) / count(*)])
               AS observed
    FROM {profiles_sql} GROUP BY {date_column}
)"""


LEARNED_BATCH_BOUNDS_SQL = f"""
SELECT process_date, metric, observed, min_value, max_value,
       coalesce(observed BETWEEN min_value AND max_value, false) AS success
FROM {_daily_metrics(DECODED_MESSAGES, "process_date")}
LEFT JOIN (
    SELECT metric, {_three_sigma_range("observed")} FROM {_daily_metrics("profile_records", "load_date")} GROUP BY metric
) USING (metric)
"""

_SALARY_BIN = """CASE WHEN isnan(salary) THEN NULL WHEN salary < 0 THEN -1 WHEN salary >= 10000 THEN 10
                      ELSE floor(salary / 1000) END"""

SALARY_DISTRIBUTION_DRIFT_SQL = f"""
WITH baseline AS (
    SELECT {_SALARY_BIN} AS bin, count(*) AS stored FROM profile_records WHERE bin IS NOT NULL GROUP BY bin
), shares AS (
    SELECT process_date, count(bin) AS n, nullif(n, 0) / sum(count(bin)) OVER (PARTITION BY process_date) AS p,
           (coalesce(any_value(stored), 0) + 1) / (SELECT coalesce(sum(stored), 0) + 12 FROM baseline) AS q
    FROM (SELECT process_date, {_SALARY_BIN} AS bin FROM {DECODED_MESSAGES}) LEFT JOIN baseline USING (bin)
    GROUP BY process_date, bin
)
SELECT process_date, sum(n)::BIGINT AS value_count, sum(p * ln(p / q)) AS divergence,
       coalesce(divergence < 0.1, false) AS success
FROM shares GROUP BY process_date
"""
