"""DuckDB SQL equivalents of the ``stream_monitoring`` jobs whose results do not depend on micro-batch boundaries."""

from rowgate.jobs.common_sql import (
    DECODED_MESSAGES,
    VALIDATED_MESSAGES,
    rule_counts,
    stdev,
)

STREAM_ROW_RULE_REPORT_SQL = f"""
SELECT process_date, rule_no, ['id', 'age', 'role', 'salary', 'email'][rule_no + 1] AS column_name, total, passed,
       total - passed AS failed, 100 * failed / total AS fail_rate, if(failed = 0, 'PASSED', 'FAILED') AS outcome
FROM {rule_counts(VALIDATED_MESSAGES, "process_date")}
"""

STREAM_TABLE_RULE_REPORT_SQL = f"""
SELECT process_date, unnest(['column_count', 'salary_mean', 'role_contains']) AS rule_name,
       unnest([9, mean, roles]) AS observed,
       unnest([true, coalesce(mean BETWEEN 1000 AND 10000, false), roles = 2]) AS success
FROM (
    SELECT process_date, avg(salary) AS mean, count(DISTINCT role) FILTER (role IN ('User', 'Admin')) AS roles
    FROM {DECODED_MESSAGES} GROUP BY process_date
)
"""

STREAM_RUNNING_STATISTICS_SQL = f"""
SELECT sender, column_name, count(*) AS row_count, count(*) - count(number) AS null_count, min(number) AS min_value,
       max(number) AS max_value, avg(number) AS mean_value, {stdev("number")} AS stdev_value,
       if(column_name = 'age', mean_value BETWEEN 18 AND 65, mean_value BETWEEN 1000 AND 10000) IS TRUE AS success
FROM (SELECT sender, unnest(['age', 'salary']) AS column_name, unnest([age::DOUBLE, salary]) AS number
      FROM {DECODED_MESSAGES})
GROUP BY sender, column_name
"""

STREAM_HOURLY_FAIL_RATES_SQL = f"""
SELECT coalesce(sent_at, received_at)::DATE AS sent_date, hour(coalesce(sent_at, received_at))::INT AS sent_hour,
       count(*) AS total, count(*) FILTER (NOT valid) AS invalid_rows,
       count(*) FILTER (received_at > sent_at + INTERVAL 10 MINUTE) AS late_rows,
       100 * invalid_rows / total AS fail_rate
FROM {VALIDATED_MESSAGES} GROUP BY 1, 2
"""

STREAM_UNIQUE_IDS_ACROSS_BATCHES_SQL = f"""
SELECT id, count(*) AS occurrences, min(message_id) AS first_message_id,
       min(process_date) AS first_date, max(process_date) AS last_date
FROM {DECODED_MESSAGES} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""
