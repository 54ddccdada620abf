"""DuckDB reference queries for the ``column_profiles`` jobs that have exact results."""

from rowgate.jobs.common_sql import (
    DECODED_MESSAGES,
    EMAIL_DETECTION_PATTERN,
    TEXT_COLUMNS,
    cells,
    stdev,
    union,
)
from rowgate.profiles import PROFILE_FIELDS

DETECT_EMAIL_COLUMNS_SQL = union(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS non_null,
           count(*) FILTER (regexp_matches({column}, '{EMAIL_DETECTION_PATTERN}')) AS matching,
           matching / nullif(non_null, 0) AS match_share, coalesce(match_share >= 0.8, false) AS is_email
    FROM {table}""" for table, columns in TEXT_COLUMNS.items() for column in columns)

BATCH_STATISTICS_BUNDLE_SQL = f"""
WITH decoded AS MATERIALIZED {DECODED_MESSAGES}
SELECT process_date, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(DISTINCT coalesce((number + 0)::VARCHAR, text)) AS distinct_count,
       min(number) AS min_value, max(number) AS max_value,
       avg(number) AS mean_value, sum(number) AS sum_value, {stdev("number")} AS stdev_value
FROM {cells("profile_records", "decoded", "process_date,", list(PROFILE_FIELDS))}
GROUP BY process_date, column_name
"""
