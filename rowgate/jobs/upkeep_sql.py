"""DuckDB SQL reference queries for the ``upkeep`` jobs."""

from rowgate.jobs.common_sql import (
    VALIDATED_MESSAGES,
    VALIDATED_RECORDS,
    PAYLOAD_OBJECTS,
    judged,
    union,
)

_INTEGER_PATTERN = "-?(0|[1-9][0-9]*)"
_REDECODED = rf"""(
    SELECT message_id, first.process_date, first.valid AS was_valid, id, role,
           TRY_CAST(regexp_extract(object ->> '$.age', '^{_INTEGER_PATTERN}$') AS INTEGER) AS age,
           TRY_CAST(regexp_extract(object ->> '$.salary', '^{_INTEGER_PATTERN}(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AS DOUBLE)
               AS salary,
           coalesce(object ->> '$.email', object ->> '$.Email', object ->> '$.e_mail') AS email
    FROM {VALIDATED_MESSAGES} AS first JOIN {PAYLOAD_OBJECTS} USING (message_id)
)"""

REDECODE_QUARANTINED_PAYLOADS_SQL = f"""
SELECT message_id, layer, process_date, valid AND NOT was_valid AS released, age, salary, email,
       [rule_no FOR rule_no IN [0, 1, 2, 3, 4] IF verdict_list[rule_no + 1] IS NOT TRUE] AS failed_rules
FROM {judged(_REDECODED)}
"""

_AGE_AND_ROLE_BY_STAGE = {
    "routed": "rule_1, rule_2",
    "rerun": "rule_1, rule_2 OR (role = 'Administrator' AND load_date = DATE '2025-02-19')",
    "rejudged": "age BETWEEN 18 AND 60, rule_2 OR role = 'Administrator'",
}

REPORT_AFTER_CORRECTIONS_SQL = union(f"""
    SELECT '{stage}' AS stage, load_date AS process_date, rule_no, count(*) AS total,
           count(*) FILTER (verdict IS NOT TRUE) AS failed, 100 * failed / total AS fail_rate
    FROM (
        SELECT load_date, unnest([0, 1, 2, 3, 4]) AS rule_no, unnest([rule_0, {conditions}, rule_3, rule_4]) AS verdict
        FROM {VALIDATED_RECORDS}
    )
    GROUP BY load_date, rule_no
    """ for stage, conditions in _AGE_AND_ROLE_BY_STAGE.items())

QUARANTINE_BACKLOG_SQL = f"""
WITH messages AS (SELECT message_id, id, received_at, valid FROM {VALIDATED_MESSAGES})
SELECT message_id, id,
       CASE WHEN id IS NULL THEN 'no_id' WHEN fix IS NOT NULL THEN 'corrected' WHEN any_valid THEN 'stale'
            ELSE 'never_valid' END AS state,
       fix[2] AS corrected_by, (fix[1] - epoch_us(received_at)) // 1000000 AS wait_seconds
FROM (
    SELECT bad.message_id, bad.id, bad.received_at, count(good.id) > 0 AS any_valid,
           min([epoch_us(good.received_at), good.message_id]) FILTER (
               good.received_at > bad.received_at
               OR (good.received_at = bad.received_at AND good.message_id > bad.message_id)) AS fix
    FROM messages AS bad LEFT JOIN (FROM messages WHERE valid) AS good ON good.id = bad.id
    WHERE NOT bad.valid GROUP BY 1, 2, 3
)
"""

_RULE_RUN_RANGES = [
    ("id", "rule_0", 1, 2),
    ("age", "rule_1", 1, 1),
    ("role", "rule_2", 1, 1),
    ("salary", "rule_3", 1, 2),
    ("email", "rule_4", 1, 2),
    ("name", "name IS NOT NULL", 2, 2),
    ("age", "age BETWEEN 18 AND 60", 2, 2),
]

QUARANTINE_FAILURES_ACROSS_RULE_VERSIONS_SQL = union(f"""
    SELECT '{column}' AS column_name, {first_run} AS first_run, {last_run} AS last_run, count(*) AS judged,
           count(*) FILTER (({condition}) IS NOT TRUE) AS failed
    FROM (SELECT *, if(load_date < DATE '2025-02-15', 1, 2) AS run FROM {VALIDATED_RECORDS})
    WHERE run BETWEEN {first_run} AND {last_run}
      AND if(run = 1, valid, rule_4 AND name IS NOT NULL AND rule_0 AND age BETWEEN 18 AND 60 AND rule_3) IS NOT TRUE
    """ for column, condition, first_run, last_run in _RULE_RUN_RANGES)
