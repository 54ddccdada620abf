"""DuckDB SQL equivalents of the ``row_checks`` jobs."""

from rowgate.jobs.common_sql import JAVA_END_ANCHOR

NULL_RULES_SQL = """
SELECT record_id, name IS NOT NULL AS name_present, transaction_date IS NOT NULL AS date_present,
       null_col_placeholder IS NULL AS placeholder_null, extra_metadata IS NULL AS metadata_null
FROM profile_records
"""

_DOUBLE_PATTERN = r"[\s\v]*([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))|(?i:nan))[\s\v]*"

CASTABLE_TYPE_RULES_SQL = rf"""
SELECT line_id,
       TRY_CAST(regexp_extract(age, '^[\s\v]*([+-]?[0-9]+)(\.[0-9]*)?[\s\v]*$', 1) AS INTEGER) IS NOT NULL
           AS age_is_integer,
       coalesce(regexp_full_match(salary, '{_DOUBLE_PATTERN}'), false) AS salary_is_double,
       coalesce(regexp_full_match(age, '{_DOUBLE_PATTERN}'), false) AS age_in_type_list
FROM profile_uploads
"""

JSON_PARSEABLE_RULE_SQL = r"""
SELECT record_id,
       json_valid(regexp_replace(replace(extra_metadata, '''', '"'), '([}\]])[^}\]"]+$', '\1'))
           AND NOT regexp_matches(extra_metadata, ',\s*[}\]]') AS parseable
FROM profile_records
"""

RANGE_RULES_SQL = """
SELECT payment_id, gross BETWEEN 0 AND 50000 AS gross_ok, hours_worked <= 250 AS hours_ok,
       fx_rate >= 0.25 AND NOT isnan(fx_rate) AS rate_ok,
       transaction_date BETWEEN DATE '2024-04-01' AND DATE '2025-01-31' AS date_ok,
       pay_period BETWEEN '2024-06' AND '2024-12' AS period_ok
FROM salary_payments
"""

VALUE_SET_RULES_SQL = """
SELECT record_id, role IN ('Admin', 'Manager') AS role_privileged,
       role NOT IN ('Intern', 'Contractor', '') AS role_not_banned, age NOT IN (0, 200, 999) AS age_not_sentinel,
       role NOT IN ('Intern', NULL) AS role_not_in_null_set
FROM profile_records
"""

IN_LARGE_SET_RULE_SQL = """
SELECT record_id, id, if(id IS NULL, NULL, id IN (SELECT id FROM role_grants WHERE id IS NOT NULL)) AS id_known
FROM profile_records
"""

NOT_IN_LARGE_SET_RULE_SQL = """
SELECT line_id, email,
       if(email IS NULL, NULL, email NOT IN (SELECT email FROM blocked_emails WHERE email IS NOT NULL)) AS email_allowed
FROM profile_uploads
"""

REGEX_RULES_SQL = rf"""
SELECT record_id,
       regexp_matches(id, '^[0-9a-f]{{8}}(-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}}{JAVA_END_ANCHOR}') AS id_matches,
       NOT regexp_matches(name, '[0-9]') AS name_avoids,
       regexp_matches(email, '\.(example|test){JAVA_END_ANCHOR}') AS email_matches_any,
       NOT regexp_matches(email, '^noreply@|^postmaster@|[;%]') AS email_avoids_all
FROM profile_records
"""

LIKE_PATTERN_RULES_SQL = """
SELECT record_id, email LIKE '%_@_%._%' AS email_fits, name NOT LIKE 'Test %' AS name_avoids,
       sender LIKE 'web-%' OR sender LIKE 'mobile-%' OR sender LIKE 'hr-___' AS sender_fits_any,
       NOT (name LIKE ' %' OR name LIKE '% ' OR contains(name, '_') OR contains(name, '%')) AS name_avoids_all
FROM profile_records
"""

LENGTH_RULES_SQL = """
SELECT record_id, length(name) BETWEEN 2 AND 19 AS name_length_ok,
       length(extra_metadata) BETWEEN 2 AND 99999 AS metadata_length_ok, length(id) = 36 AS id_length_ok
FROM profile_records
"""


def _matches_date_format(column: str, regex: str, fmt: str) -> str:
    return f"coalesce(regexp_full_match({column}, '{regex}') AND try_strptime({column}, '{fmt}') IS NOT NULL, false)"


DATE_FORMAT_RULES_SQL = f"""
SELECT line_id,
       {_matches_date_format("transaction_date", "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")} AS date_is_iso,
       {_matches_date_format("transaction_date", "[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y")} AS date_is_day_first,
       {_matches_date_format("updated_at", "[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}", "%Y-%m-%d %H:%M:%S")}
           AS updated_is_standard
FROM profile_uploads
"""

_TIME_PATTERN = r"[ T](?:[01]?[0-9]|2[0-3]):[0-5]?[0-9](?::[0-5]?[0-9](?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?"
_TIMESTAMP_PATTERN = rf"^[\s\v]*([0-9]{{4}})(?:-([0-9]{{1,2}})(?:-([0-9]{{1,2}})(?:{_TIME_PATTERN})?)?)?[\s\v]*$"


def _is_timestamp_parseable(column: str) -> str:
    parts = (
        f"coalesce(TRY_CAST(regexp_extract({column}, '{_TIMESTAMP_PATTERN}', {group}) AS INT), 1)"
        for group in (1, 2, 3)
    )
    is_valid_date = f"try(make_date({', '.join(parts)})) IS NOT NULL"
    return f"coalesce(regexp_matches({column}, '{_TIMESTAMP_PATTERN}') AND {is_valid_date}, false)"


TIMESTAMP_PARSEABLE_RULE_SQL = f"""
SELECT line_id, {_is_timestamp_parseable("transaction_date")} AS date_parseable,
       {_is_timestamp_parseable("updated_at")} AS updated_parseable
FROM profile_uploads
"""

PAIR_GREATER_RULES_SQL = """
SELECT payment_id, gross > net AS gross_above_net, gross >= net AS gross_at_least_net,
       settled_at > booked_at AS settled_after_booked
FROM salary_payments
"""

PAIR_EQUAL_RULES_SQL = """
SELECT payment_id, currency = payout_currency AS same_currency,
       currency IS NOT DISTINCT FROM payout_currency AS same_currency_null_safe
FROM salary_payments
"""

PAIR_IN_SET_RULE_SQL = """
SELECT payment_id,
       (country = 'Avrenia' AND currency = 'AVK') OR (country = 'Borvath' AND currency = 'BVT')
       OR (country IN ('Celmora', 'Dunvel') AND currency = 'UNX')
       OR (country = 'Eskarth' AND currency = 'EKR') OR (country = 'Fyrland' AND currency = 'FYM') AS pair_ok
FROM salary_payments
"""

PAIR_IN_LARGE_SET_RULE_SQL = """
WITH pairs AS (SELECT id, role FROM role_grants WHERE id IS NOT NULL AND role IS NOT NULL)
SELECT record_id,
       CASE WHEN r.id IS NOT NULL AND r.role IS NOT NULL
                 THEN EXISTS (FROM pairs p WHERE p.id = r.id AND p.role = r.role)
            WHEN r.id IS NOT NULL THEN nullif(EXISTS (FROM pairs p WHERE p.id = r.id), true)
            WHEN r.role IS NOT NULL THEN nullif(EXISTS (FROM pairs p WHERE p.role = r.role), true)
            ELSE nullif(EXISTS (FROM pairs), true) END AS role_granted
FROM profile_records r
"""

UNIQUE_WITHIN_RECORD_RULE_SQL = """
SELECT payment_id,
       (entered_by IS DISTINCT FROM checked_by) AND (entered_by IS DISTINCT FROM released_by)
       AND (checked_by IS DISTINCT FROM released_by) AS clerks_differ
FROM salary_payments
"""

UNIQUE_VALUES_RULE_SQL = """
SELECT record_id, if(id IS NULL, NULL, count(*) OVER (PARTITION BY id) = 1) AS id_unique,
       if(email IS NULL, NULL, count(*) OVER (PARTITION BY email) = 1) AS email_unique
FROM profile_records
"""
