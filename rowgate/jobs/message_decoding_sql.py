"""DuckDB reference queries for the ``message_decoding`` jobs."""

from rowgate.jobs.common_sql import (
    DECODED_MESSAGES,
    FIELD_LITERALS_SQL,
    FIELD_COLUMNS_SQL,
    PAYLOAD_OBJECTS,
)

DECODE_MESSAGES_SQL = f"SELECT message_id, {FIELD_COLUMNS_SQL} FROM {DECODED_MESSAGES}"

_FIELD_KINDS = f"""(
    SELECT *, json_type(object, '$.' || field_name) AS sent_as,
           CASE WHEN object IS NULL THEN 'unreadable' WHEN sent_as IS NULL THEN 'absent'
                WHEN sent_as = 'NULL' THEN 'json_null' WHEN sent_as = 'VARCHAR' THEN 'string'
                WHEN sent_as IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(sent_as)
                WHEN sent_as <> 'DOUBLE' AND TRY_CAST(object ->> ('$.' || field_name) AS INTEGER) IS NOT NULL
                     THEN 'integer'
                ELSE 'other_number' END AS json_kind,
           (field_name IN ('age', 'salary') AND json_kind IN ('string', 'boolean', 'array', 'object'))
               OR (field_name = 'age' AND json_kind = 'other_number') AS wrong_type
    FROM (SELECT *, unnest([{FIELD_LITERALS_SQL}]) AS field_name FROM {PAYLOAD_OBJECTS})
)"""

DECODE_FAULTS_WITH_PAYLOAD_SQL = f"""
SELECT message_id, log_partition, log_offset,
       CASE WHEN payload IS NULL THEN 'no_payload' WHEN object IS NULL THEN 'not_object' ELSE 'wrong_type' END AS fault,
       coalesce(list(field_name ORDER BY field_name) FILTER (wrong_type), []) AS bad_fields, payload
FROM {_FIELD_KINDS}
WHERE object IS NULL OR wrong_type
GROUP BY message_id, log_partition, log_offset, payload, object
"""

PAYLOAD_KEY_DRIFT_SQL = f"""
SELECT key_name, key_name IN ({FIELD_LITERALS_SQL}) AS declared, count(DISTINCT message_id) AS message_count,
       count(DISTINCT sender) AS sender_count, min(process_date) AS first_date, max(process_date) AS last_date
FROM (SELECT *, unnest(json_keys(object)) AS key_name FROM {PAYLOAD_OBJECTS})
GROUP BY key_name
"""

FIELD_FAULT_REPORT_SQL = f"""
SELECT field_name, json_kind, count(*) AS message_count, wrong_type FROM {_FIELD_KINDS} GROUP BY ALL
"""
