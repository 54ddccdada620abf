"""Edge-case rows to append to the sample tables. All data is synthetic, including the malformed payloads."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_FIRST_ID = 9_000_000_000
_VALID_PROFILE = {
    "id": "odd",
    "name": "Odd One",
    "age": 30,
    "role": "Dev",
    "salary": 4000.0,
    "email": "odd@mail.example",
}

_PAYLOADS = [
    None,
    b"",
    b"   ",
    b"null",
    b"{}",
    b"\xff\xfe",
    b'[{"id": "in-array"}]',
    b'{"id": "cut-off", "age": 3',
    b'{"id": "cut-off-later", "age": "x", "name": "a',
    b'{"ID": "upper-case", "Age": 30}',
    b'{"\\u0069d": "escaped-key", "": 1}',
    b'{"id": "", "age": 2147483648, "salary": "NaN"}',
    b'{"id": "", "age": -2147483648, "salary": -5}',
    b'{"id": 7, "age": {"id": "nested"}, "salary": [1], "role": true}',
    b'{"age": 7.0, "salary": 1e3, "extra_metadata": {"a": [1, null]}}',
    *[json.dumps(_VALID_PROFILE).encode()] * 3,
]

_MESSAGES = [
    {
        "log_partition": 99,
        "log_offset": 3 * index,
        "received_at": received_at,
        "payload": payload,
    }
    for index, (received_at, payload) in enumerate(
        [
            *((dt.datetime(2025, 3, 15), payload) for payload in _PAYLOADS),
            (dt.datetime(2025, 4, 2, 23, 59, 59, 999999), None),
            (dt.datetime(2024, 12, 31), json.dumps(_VALID_PROFILE).encode()),
        ]
    )
]

_RECORDS = [
    {"load_date": dt.date(2025, 1, 1)},
    {"load_date": dt.date(2025, 1, 2), **_VALID_PROFILE},
    *(
        {"load_date": dt.date(2025, 3, 3), **_VALID_PROFILE, "salary": salary}
        for salary in (math.nan, math.nan, math.inf, 0.0, None)
    ),
    {"load_date": dt.date(2025, 2, 19), **_VALID_PROFILE, "role": "Administrator"},
    {
        "load_date": dt.date(2025, 2, 19),
        **_VALID_PROFILE,
        "id": "",
        "name": "\U0001f600\n%",
        "email": "odd@mail.example\n",
    },
    {
        "load_date": dt.date(2025, 2, 20),
        **_VALID_PROFILE,
        "id": "",
        "age": 2**31 - 1,
        "role": "",
        "email": "",
    },
    {
        "load_date": dt.date(2025, 2, 20),
        **_VALID_PROFILE,
        "id": None,
        "age": -(2**31),
        "extra_metadata": "null",
    },
]

_UPLOADS = [
    {"file_name": ""},
    *(
        {
            "file_name": "odd",
            "id": "odd",
            "age": number_text,
            "salary": number_text,
            "transaction_date": date_text,
            "updated_at": date_text,
        }
        for number_text, date_text in [
            ("+041", "2024-02-29"),
            ("41.", "2025-02-29"),
            ("\t41\n", "2025-2-3"),
            ("4e1", "2025-02-03 24:00:00"),
            ("2147483648", "2025-02-03T10:15:30.5+01:00"),
            ("-Infinity", "03/02/2025"),
            ("٤١", "20250203"),
            ("", ""),
        ]
    ),
]

_MAX_AMOUNT = Decimal("999999999999.99")
_PAYMENTS = [
    {},
    {
        "record_id": -1,
        "pay_period": "",
        "gross": _MAX_AMOUNT,
        "net": -_MAX_AMOUNT,
        "run_no": 0,
        "pay_tags": [],
    },
    {
        "pay_period": "odd",
        "fx_rate": -math.inf,
        "hours_worked": -(2**15),
        "pay_tags": [None],
        "bank": {},
    },
    {
        "pay_period": "odd",
        "fx_rate": math.inf,
        "hours_worked": 2**15 - 1,
        "receipt": b"",
        "currency": "UNX",
    },
]

_RULES = [
    dict(
        rule_set="odd",
        table_name=table,
        rule_no=0,
        rule_type=rule_type,
        column_name=column,
        kwargs=kwargs,
    )
    for table, rule_type, column, kwargs in [
        ("profile_records", None, None, None),
        ("profile_records", "expect_column_values_to_not_be_null", "ID", None),
        ("profile_records", "expect_column_values_to_be_between", "salary", "{}"),
        (
            "profile_records",
            "expect_column_values_to_be_between",
            "age",
            '{"min_value": "18"}',
        ),
        ("profile_records", "expect_column_values_to_be_between", "age", "[18, 65]"),
        ("profile_records", "expect_column_values_to_not_be_in_set", "role", None),
        (
            "profile_records",
            "expect_column_values_to_be_in_set",
            "age",
            '{"value_set": [30]}',
        ),
        (
            "profile_uploads",
            "expect_column_values_to_be_between",
            "age",
            '{"min_value": 18}',
        ),
        ("salary_payments", "expect_column_values_to_be_null", "bank", '{"mostly": 0}'),
        (
            "salary_payments",
            "expect_column_sum_to_be_between",
            None,
            '{"column": "fx_rate", "min_value": 0}',
        ),
        ("salary_payments", "expect_column_min_to_be_between", "booked_at", None),
        ("role_grants", "expect_table_row_count_to_be_between", None, None),
    ]
]

_ROWS_WITH_GENERATED_IDS = {
    "profile_messages": _MESSAGES,
    "profile_records": _RECORDS,
    "profile_uploads": _UPLOADS,
    "salary_payments": _PAYMENTS,
    "quality_rules": _RULES,
}
_ROWS_WITHOUT_GENERATED_IDS = {
    "role_grants": [
        {},
        {"id": "odd"},
        {"role": ""},
        {"id": "", "role": "Dev"},
        {"id": "", "role": "Dev"},
    ],
    "blocked_emails": [{}, {"email": ""}, {"email": ""}],
}


def write_tables_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    for name, rows in {
        **_ROWS_WITH_GENERATED_IDS,
        **_ROWS_WITHOUT_GENERATED_IDS,
    }.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name in _ROWS_WITH_GENERATED_IDS:
            rows = [
                {table.column_names[0]: _FIRST_ID + index, **row}
                for index, row in enumerate(rows)
            ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target_dir / f"{name}.parquet",
        )
