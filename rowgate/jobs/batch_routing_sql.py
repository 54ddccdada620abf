"""DuckDB reference queries for the ``batch_routing`` jobs."""

from rowgate.jobs.common_sql import (
    VALIDATED_RECORDS,
    VALID_UNDER_REVISED_RULES,
    judged,
    routed,
)

BATCH_VALIDATE_AND_ROUTE_SQL = routed(
    f"(SELECT *, DATE '2025-03-01' AS process_date FROM {VALIDATED_RECORDS})",
    "record_id",
)

_TYPED_UPLOADS = r"""(
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(age, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS INTEGER) AS age,
        TRY_CAST(regexp_extract(salary, '^ *([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?) *$', 1) AS DOUBLE) AS salary)
    FROM profile_uploads
)"""

TEXT_UPLOADS_VALIDATE_AND_ROUTE_SQL = f"""
SELECT line_id, layer, age, salary,
       [rule_no FOR rule_no IN [0, 1, 2, 3, 4] IF verdict_list[rule_no + 1] IS NOT TRUE] AS failed_rules
FROM {judged(_TYPED_UPLOADS)}
"""

LAYER_READ_BACK_SQL = f"""
SELECT layer, load_date::VARCHAR AS scope, count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM {VALIDATED_RECORDS} GROUP BY layer, load_date
UNION ALL
SELECT layer, 'all', count(record_id), count(DISTINCT id)
FROM (SELECT unnest(['silver', 'quarantine']) AS layer) LEFT JOIN {VALIDATED_RECORDS} USING (layer) GROUP BY layer
"""

TABLE_RULE_GATE_SQL = f"""
SELECT load_date, coalesce(avg(salary) BETWEEN 1000 AND 10000, false) AS mean_ok,
       count(DISTINCT role) FILTER (role IN ('User', 'Admin')) = 2 AS roles_ok,
       if(mean_ok AND roles_ok, count(*) FILTER (valid), 0) AS silver_rows,
       count(*) FILTER (valid) - silver_rows AS held_rows, count(*) FILTER (NOT valid) AS quarantine_rows
FROM {VALIDATED_RECORDS} GROUP BY load_date
"""

RELEASE_HELD_BATCH_SQL = f"""
SELECT process_date, if(publishes, valid_rows, 0) AS silver_rows, valid_rows - silver_rows AS held_rows,
       total - valid_rows AS quarantine_rows
FROM (
    SELECT load_date AS process_date, count(*) AS total,
           count(*) FILTER (valid OR (role = admin AND rule_0 AND rule_1 AND rule_3 AND rule_4)) AS valid_rows,
           avg(salary) BETWEEN 1000 AND 10000 AND bool_or(role = 'User') AND bool_or(role = admin) AS publishes
    FROM (SELECT *, if(load_date = DATE '2025-02-19', 'Administrator', 'Admin') AS admin FROM {VALIDATED_RECORDS})
    GROUP BY load_date
)
"""

RERUN_ONE_DAY_SQL = f"""
SELECT if(load_date = DATE '2025-02-19' AND role = 'Administrator' AND rule_0 AND rule_1 AND rule_3 AND rule_4,
          'silver', layer) AS layer,
       load_date AS process_date, count(*) AS row_count, count(DISTINCT record_id) AS record_count
FROM {VALIDATED_RECORDS} GROUP BY 1, 2
"""

REJUDGE_LAYERS_AFTER_RULE_CHANGE_SQL = f"""
SELECT record_id, if(valid_now, 'silver', 'quarantine') AS layer, load_date AS process_date,
       CASE WHEN valid = valid_now THEN 'kept' WHEN valid_now THEN 'released' ELSE 'withdrawn' END AS movement
FROM (SELECT *, {VALID_UNDER_REVISED_RULES} AS valid_now FROM {VALIDATED_RECORDS})
"""
