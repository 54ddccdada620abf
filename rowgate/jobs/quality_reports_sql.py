"""DuckDB SQL equivalents of the ``quality_reports`` jobs."""

from rowgate.jobs.common_sql import (
    VALIDATED_MESSAGES,
    VALIDATED_RECORDS,
    VALID_UNDER_REVISED_RULES,
    rule_counts,
)

_DAILY_COUNTS = rule_counts(VALIDATED_RECORDS, "load_date")

BATCH_QUALITY_REPORT_SQL = f"""
SELECT load_date, rule_no, 'row' AS kind, total, 100 * (total - passed) / total AS observed, passed = total AS success
FROM {_DAILY_COUNTS}
UNION ALL
SELECT load_date, unnest([5, 6, 7]), 'table', total, unnest([9, mean, roles]),
       unnest([true, coalesce(mean BETWEEN 1000 AND 10000, false), roles = 2])
FROM (
    SELECT load_date, count(*) AS total, avg(salary) AS mean,
           count(DISTINCT role) FILTER (role IN ('User', 'Admin')) AS roles
    FROM profile_records GROUP BY load_date
)
"""

SCORE_UNDER_NULL_POLICIES_SQL = f"""
SELECT record_id, score AS score_propagate,
       len([verdict FOR verdict IN verdict_list IF verdict]) / 5 AS score_fail,
       len([verdict FOR verdict IN verdict_list IF verdict IS NOT FALSE]) / 5 AS score_skip,
       status AS status_strict, if(score_skip = 1, 'VALID', 'INVALID') AS status_skip
FROM {VALIDATED_RECORDS}
"""

MOSTLY_THRESHOLD_REPORT_SQL = f"""
SELECT load_date, rule_no, if(rule_no = 0, 1, 0.95)::DOUBLE AS mostly, total, passed, passed / total AS pass_share,
       100 * passed >= if(rule_no = 0, 100, 95) * total AS success
FROM {_DAILY_COUNTS}
"""

DAILY_FAIL_RATE_TREND_SQL = f"""
SELECT load_date, rule_no, 100 * (total - passed) / total AS fail_rate,
       100 * sum(total - passed) OVER week / sum(total) OVER week AS baseline_rate,
       coalesce(fail_rate - baseline_rate > 5, false) AS alert
FROM {_DAILY_COUNTS}
WINDOW week AS (
    PARTITION BY rule_no ORDER BY load_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
"""

RULE_CHANGE_IMPACT_SQL = f"""
SELECT load_date, status AS old_status, if({VALID_UNDER_REVISED_RULES}, 'VALID', 'INVALID') AS new_status,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY load_date) AS day_share
FROM {VALIDATED_RECORDS} GROUP BY 1, 2, 3
"""

QUARANTINE_FAILURE_PATTERNS_SQL = f"""
SELECT array_to_string([CASE met WHEN true THEN 'T' WHEN false THEN 'F' ELSE 'N' END FOR met IN verdict_list], '')
           AS verdicts,
       count(*) AS row_count, count(*) / sum(count(*)) OVER () AS quarantine_share, score
FROM {VALIDATED_MESSAGES} WHERE NOT valid GROUP BY verdict_list, score
"""

TOP_FAILING_VALUES_SQL = f"""
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, bad_value)::INT AS place,
       bad_value, count(*) AS row_count, count(DISTINCT sender) AS sender_count
FROM (
    SELECT sender, unnest(['age', 'role', 'email']) AS column_name, unnest([age::VARCHAR, role, email]) AS bad_value,
           unnest([rule_1, rule_2, rule_4]) AS verdict
    FROM {VALIDATED_RECORDS}
)
WHERE NOT verdict GROUP BY column_name, bad_value QUALIFY place <= 10
"""

SENDER_QUALITY_SCORECARD_SQL = f"""
SELECT sender, total, valid_rows, valid_rows / total AS valid_share,
       list_position(failures, nullif(list_max(failures), 0)) - 1 AS worst_rule,
       rank() OVER (ORDER BY valid_rows / total DESC)::INT AS place
FROM (
    SELECT sender, count(*) AS total, count(*) FILTER (valid) AS valid_rows,
           [{", ".join(f"count(*) FILTER (rule_{rule_no} IS NOT TRUE)" for rule_no in range(5))}] AS failures
    FROM {VALIDATED_MESSAGES} GROUP BY sender
)
"""

_CONFLICTING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in ("name", "age", "role", "salary", "email")
)

DUPLICATE_ID_REPORT_SQL = f"""
SELECT id, count(*) AS row_count, count(DISTINCT (name, age, role, salary, email)) AS version_count,
       [field FOR field IN [{_CONFLICTING_COLUMNS}] IF field IS NOT NULL] AS differing_fields,
       min(load_date) AS first_date, max(load_date) AS last_date
FROM profile_records WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""
