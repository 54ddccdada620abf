"""DuckDB SQL equivalents of the ``stream_routing`` jobs."""

from rowgate.jobs.common_sql import DECODED_MESSAGES, VALIDATED_MESSAGES, routed

STREAM_VALIDATE_AND_ROUTE_SQL = routed(VALIDATED_MESSAGES, "message_id")

EMPTY_RULE_SET_ROUTING_SQL = f"""
SELECT process_date, count(*) AS silver_rows, 0::BIGINT AS quarantine_rows, count(*) - count(id) AS null_ids
FROM {DECODED_MESSAGES} GROUP BY process_date
"""

STREAM_LARGE_SET_RULES_SQL = f"""
SELECT *, if(id_known AND email_allowed, 'VALID', 'INVALID') AS status
FROM (
    SELECT message_id, if(id IS NULL, NULL, id IN (SELECT id FROM role_grants WHERE id IS NOT NULL)) AS id_known,
           if(email IS NULL, NULL, email NOT IN (SELECT email FROM blocked_emails WHERE email IS NOT NULL))
               AS email_allowed
    FROM {DECODED_MESSAGES}
)
"""

STREAM_UPSERT_CURRENT_PROFILES_SQL = f"""
SELECT id, message_id, name, age, role, salary, email
FROM {VALIDATED_MESSAGES} WHERE valid
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
"""

STREAM_RESTART_AFTER_STOP_SQL = f"""
SELECT layer, process_date, count(*) AS row_count, count(DISTINCT message_id) AS message_count
FROM {VALIDATED_MESSAGES} GROUP BY layer, process_date
"""
