"""DuckDB reference queries for ``configured_checks``. Each stored rule is joined to its column's unpivoted values."""

from rowgate.jobs.common_sql import NUMERIC_COLUMNS, TEXT_COLUMNS, cells, stdev, union

_ROW_KEYS = {
    "profile_records": "record_id",
    "profile_uploads": "line_id",
    "salary_payments": "payment_id",
}
_OTHER_COLUMNS = {
    "profile_records": ["load_date"],
    "profile_uploads": [],
    "salary_payments": [
        "transaction_date",
        "booked_at",
        "settled_at",
        "approved",
        "pay_tags",
        "bank",
        "receipt",
    ],
}
_COLUMNS = {
    table: [*TEXT_COLUMNS[table], *NUMERIC_COLUMNS[table], *others]
    for table, others in _OTHER_COLUMNS.items()
}

_ALL_CELLS = union(
    f"FROM {cells(table, keep=f'{_ROW_KEYS[table]} AS row_key,', names=columns)}"
    for table, columns in _COLUMNS.items()
)
_DECLARED_COLUMNS = ", ".join(
    f"('{table}', '{column}', {column in NUMERIC_COLUMNS[table]}, {column in TEXT_COLUMNS[table]})"
    for table, columns in _COLUMNS.items()
    for column in columns
)

_STORED_RULES = f"""
cells AS ({_ALL_CELLS}),
declared (table_name, tested, is_number, is_text) AS (VALUES {_DECLARED_COLUMNS}),
parsed AS (
    SELECT *, CASE WHEN kwargs IS NULL THEN '{{}}' WHEN try(json_type(kwargs)) = 'OBJECT' THEN kwargs END AS parameters,
           coalesce(column_name, parameters ->> '$.column') AS tested,
           TRY_CAST(parameters ->> '$.min_value' AS DOUBLE) AS low,
           TRY_CAST(parameters ->> '$.max_value' AS DOUBLE) AS high,
           list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
                        [json_type(parameters, '$.min_value'), json_type(parameters, '$.max_value')]) AS bounds_fit
    FROM quality_rules
),
stored AS (FROM parsed LEFT JOIN declared USING (table_name, tested))"""

_ROW_RULE_RESULTS = f"""{_STORED_RULES},
row_rules AS (
    SELECT *, replace(rule_type, 'expect_column_values_to_', '') AS test,
           coalesce(parameters ->> '$.value_set[*]', []) AS members,
           CASE WHEN json_type(parameters, '$.regex') = 'VARCHAR' THEN parameters ->> '$.regex' END AS pattern,
           coalesce(parameters IS NOT NULL AND CASE
               WHEN test LIKE '%null' THEN is_text IS NOT NULL
               WHEN test LIKE '%between' THEN is_number AND bounds_fit
               WHEN test LIKE '%set' THEN is_text
                    AND coalesce(json_type(parameters, '$.value_set'), 'NULL') IN ('NULL', 'ARRAY')
                    AND list_has_all(['VARCHAR', 'NULL'], json_type(parameters, '$.value_set[*]'))
               ELSE is_text AND try(regexp_matches('', pattern)) IS NOT NULL END, false) AS usable
    FROM stored
    WHERE regexp_full_match(rule_type, 'expect_column_values_to_((not_)?(be_null|be_in_set|match_regex)|be_between)')
),
usable_rules AS MATERIALIZED (FROM row_rules WHERE usable),
verdicts AS (
    SELECT rule_id, rule_set, rule_no, row_key, starts_with(test, 'not_') <> CASE
               WHEN test LIKE '%null' THEN text IS NULL
               WHEN test LIKE '%between'
                    THEN number BETWEEN coalesce(low, '-inf'::DOUBLE) AND coalesce(high, 'inf'::DOUBLE)
               WHEN test LIKE '%set'
                    THEN list_contains(members, text) OR nullif(list_count(members) < len(members), true)
               ELSE regexp_matches(text, pattern) END AS verdict
    FROM usable_rules r JOIN cells c ON c.table_name = r.table_name AND c.column_name = r.tested
)"""

CONFIGURED_ROW_RULES_REPORT_SQL = f"""
WITH {_ROW_RULE_RESULTS}
SELECT rule_id, if(usable, count(*) FILTER (verdict), NULL) AS passed, count(row_key) - passed AS failed,
       CASE WHEN NOT usable THEN 'ERROR' WHEN failed = 0 THEN 'PASSED' ELSE 'FAILED' END AS outcome
FROM row_rules LEFT JOIN verdicts USING (rule_id)
GROUP BY rule_id, usable
"""

CONFIGURED_WIDE_RULE_SCORING_SQL = f"""
WITH {_ROW_RULE_RESULTS}
SELECT record_id, (count(*) FILTER (verdict))::INT AS passed, (count(*) FILTER (NOT verdict))::INT AS failed,
       (count(rule_id) - count(verdict))::INT AS undecided,
       if(undecided = 0, passed / nullif(count(rule_id), 0), NULL) AS score,
       if(failed + undecided = 0, 'VALID', 'INVALID') AS status,
       min(rule_no) FILTER (verdict IS NOT TRUE) AS first_failed
FROM profile_records LEFT JOIN (FROM verdicts WHERE rule_set = 'records_wide') ON row_key = record_id
GROUP BY record_id
"""

RULE_REJECTION_FUNNEL_SQL = f"""
WITH {_ROW_RULE_RESULTS},
rejected AS (
    SELECT first(rule_id ORDER BY rule_no, rule_id) AS rule_id, count(*) AS unmet
    FROM verdicts WHERE rule_set = 'records_wide' AND verdict IS NOT TRUE GROUP BY row_key
)
SELECT rule_id, count(unmet) AS rejected_first, count(*) FILTER (unmet = 1) AS rejected_alone
FROM usable_rules LEFT JOIN rejected USING (rule_id)
WHERE rule_set = 'records_wide' GROUP BY rule_id
"""

CONFIGURED_TABLE_RULES_REPORT_SQL = f"""
WITH {_STORED_RULES},
sizes AS ({union(f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}" for table in _COLUMNS)}),
figures AS (
    SELECT table_name, column_name AS tested, min(number) AS least, max(number) AS greatest, avg(number) AS mean,
           sum(number) AS total, {stdev("number")} AS deviation,
           count(DISTINCT text) AS different, count(text) AS present
    FROM cells GROUP BY 1, 2
),
observations AS (
    SELECT rule_id, low, high, regexp_extract(rule_type, '^expect_(.*)_to_be_between$', 1) AS statistic,
           coalesce(parameters IS NOT NULL AND bounds_fit AND CASE
               WHEN statistic = 'table_row_count' THEN row_count IS NOT NULL
               WHEN statistic LIKE '%value%' THEN is_number IS NOT NULL
               ELSE is_number END, false) AS usable,
           MAP {{'table_row_count': row_count, 'column_min': least, 'column_max': greatest, 'column_mean': mean,
                'column_sum': total, 'column_stdev': deviation, 'column_unique_value_count': coalesce(different, 0),
                'column_proportion_of_unique_values': different / row_count,
                'column_proportion_of_non_null_values': present / row_count}} AS known
    FROM stored LEFT JOIN sizes USING (table_name) LEFT JOIN figures USING (table_name, tested)
)
SELECT rule_id, if(usable, known[statistic], NULL) AS observed,
       CASE WHEN NOT usable THEN 'ERROR'
            WHEN observed BETWEEN coalesce(low, '-inf'::DOUBLE) AND coalesce(high, 'inf'::DOUBLE) THEN 'PASSED'
            ELSE 'FAILED' END AS outcome
FROM observations WHERE map_contains(known, statistic)
"""
