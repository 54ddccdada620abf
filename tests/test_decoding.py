"""Tests for JSON decoding and text column casts. All payloads are synthetic, and some are deliberately malformed."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql.functions import col

from rowgate import decode_payloads
from rowgate.functions.json_text import is_json_parseable
from rowgate.operators.decoding import (
    decode_faults,
    count_field_kinds,
    summarize_key_usage,
    cast_text_columns,
)
from rowgate.profiles import profile_schema

SCHEMA = profile_schema("id", "age", "salary")
NULL_FIELDS = (None, None, None)

# Each case is (payload, decoded fields, fault, fields with type mismatches).
CASES = [
    (
        b'{"salary": 5, "age": 7, "id": "a\\u00e9", "other": 1}',
        ("aé", 7, 5.0),
        None,
        None,
    ),
    (b' {"id": null, "Age": 7}', NULL_FIELDS, None, None),
    (b'{"id": {"a": [1, true]}}', ('{"a":[1,true]}', None, None), None, None),
    (
        b'{"id": 12, "age": "7", "salary": 1.5}',
        ("12", None, 1.5),
        "wrong_type",
        ["age"],
    ),
    (
        b'{"age": 7.0, "salary": "NaN", "id": "a"}',
        ("a", None, None),
        "wrong_type",
        ["age", "salary"],
    ),
    (
        b'{"age": "", "salary": "", "id": "a"}',
        ("a", None, None),
        "wrong_type",
        ["age", "salary"],
    ),
    (b'{"age": 2147483648, "id": "a"}', ("a", None, None), "wrong_type", ["age"]),
    (
        b'{"age": {"id": "inner"}, "salary": [{"age": 1}]}',
        NULL_FIELDS,
        "wrong_type",
        ["age", "salary"],
    ),
    (b'{"id": "a", "_corrupt_record": "sent"}', ("a", None, None), None, None),
    (b'{"id": "a", "age": 7', NULL_FIELDS, "not_object", []),
    (b'{"id": "a", "age": 7, "salary": "cut', NULL_FIELDS, "not_object", []),
    (b'{"age": 7, "id": "bad \\x escape"}', NULL_FIELDS, "not_object", []),
    (b'{"id": "a", "other": [1,]}', NULL_FIELDS, "not_object", []),
    (b'[{"id": "a"}]', NULL_FIELDS, "not_object", []),
    (b"[]", NULL_FIELDS, "not_object", []),
    (b'""', NULL_FIELDS, "not_object", []),
    (b"null", NULL_FIELDS, "not_object", []),
    (b"\xff\xfe", NULL_FIELDS, "not_object", []),
    (b"", NULL_FIELDS, "not_object", []),
    (None, NULL_FIELDS, "no_payload", []),
]


@pytest.fixture(scope="module")
def messages(frame):
    return frame(
        "place int, payload binary",
        [(index, case[0]) for index, case in enumerate(CASES)],
    )


def test_decode_fault_nulls_only_affected_fields(messages):
    decoded_df = (
        decode_payloads(messages, SCHEMA).orderBy("place").select(*SCHEMA.names)
    )
    assert [tuple(row) for row in decoded_df.collect()] == [
        fields for _, fields, _, _ in CASES
    ]


def test_decode_faults_are_classified_and_preserve_raw_payload(messages):
    faults_df = (
        decode_faults(messages, SCHEMA)
        .orderBy("place")
        .select("payload", "fault", "bad_fields")
    )
    assert [tuple(row) for row in faults_df.collect()] == [
        (payload, fault, bad_fields) for payload, _, fault, bad_fields in CASES if fault
    ]


def generate_corrupted_payloads():
    """Yield every truncation of the sample payloads, plus copies with one character deleted, replaced or inserted."""
    rng = random.Random(5)
    for payload in [
        '{"id": "a\\u00e9\\n", "age": 41, "salary": -1.5e3, "meta": {"tags": [1, "x", null]}}',
        '{"meta": [true, {}], "age": "41", "salary": [1, {"a": 2}], "id": "b"}',
    ]:
        yield from (payload[:end] for end in range(len(payload)))
        for _ in range(1500):
            index = rng.randrange(len(payload))
            yield payload[:index] + rng.choice(["", *'{}[]",:\\ .-0e1x']) + payload[
                index + rng.randrange(2) :
            ]


def parse_with_python(text):
    """Parse the payload's fields with Python's JSON parser, or return None if the expected result is ambiguous."""
    try:
        parsed = json.loads(text)
    except json.JSONDecodeError as error:
        return (
            None
            if error.msg == "Extra data" and text.lstrip().startswith("{")
            else NULL_FIELDS
        )
    profile_id, age, salary = map(parsed.get, SCHEMA.names)
    return (
        profile_id,
        age if type(age) is int else None,
        float(salary) if type(salary) in (int, float) else None,
    )


def test_corrupted_payload_decoding_matches_python_json(frame):
    expected = {
        text: fields
        for text in generate_corrupted_payloads()
        if (fields := parse_with_python(text))
    }
    decoded_df = decode_payloads(
        frame("payload binary", [text.encode() for text in expected]), SCHEMA
    )
    assert {row.payload.decode(): row[1:] for row in decoded_df.collect()} == expected


def test_rejects_schema_fields_that_collide_with_message_columns(frame):
    with pytest.raises(ValueError, match="already have"):
        decode_payloads(frame("ID string, payload binary", []), SCHEMA)


def test_counts_field_values_by_json_kind(frame):
    json_values = [
        "7",
        "-2147483648",
        "2147483648",
        "1" + "0" * 30,
        "7.0",
        "7e0",
        '"7"',
        "null",
        "true",
        "[]",
        "{}",
    ]
    payloads = [f'{{"age": {value}}}'.encode() for value in json_values] + [
        b"{}",
        b"{",
        None,
    ]
    kind_counts = count_field_kinds(
        frame("payload binary", payloads), profile_schema("age")
    ).collect()
    assert {
        row.json_kind: (row.message_count, row.wrong_type) for row in kind_counts
    } == {
        "integer": (2, False),
        "other_number": (4, True),
        "string": (1, True),
        "json_null": (1, False),
        "boolean": (1, True),
        "array": (1, True),
        "object": (1, True),
        "absent": (1, False),
        "unreadable": (2, False),
    }


def test_key_usage_counts_only_top_level_keys_of_valid_objects(frame):
    first_seen = dt.datetime(2025, 3, 1)
    last_seen = dt.datetime(2025, 3, 9)
    messages_df = frame(
        "sender string, received_at timestamp_ntz, payload binary",
        [
            ("web", first_seen, b'{"id": 1, "id": 2, "meta": {"inner": 1}}'),
            (None, last_seen, b'{"\\u0069d": null}'),
            ("app", last_seen, b'{"id": 1, "cut": '),
        ],
    )
    assert sorted(map(tuple, summarize_key_usage(messages_df, ["id"]).collect())) == [
        ("id", True, 2, 1, first_seen.date(), last_seen.date()),
        ("meta", False, 1, 1, first_seen.date(), first_seen.date()),
    ]


def test_cast_text_columns_preserves_original_values(frame):
    texts = [" +41.9 ", "4e1", "41.", "NaN", "2147483648", None]
    raw_df = frame(
        "id string, age string, salary string", [(text, text, text) for text in texts]
    )
    typed_rows = cast_text_columns(raw_df, SCHEMA).collect()
    assert [row.age for row in typed_rows] == [41, None, None, None, None, None]
    assert [row.salary for row in typed_rows] == [
        41.9,
        40.0,
        None,
        None,
        2147483648.0,
        None,
    ]
    assert [(row.id, *row.original) for row in typed_rows] == [
        (text, text, text) for text in texts
    ]


DEEPLY_NESTED_JSON = "[" * 5000 + "]" * 5000
OVERSIZED_JSON_VALUES = {
    "deep": DEEPLY_NESTED_JSON,
    "digits": "9" * 1001,
    "string": f'"{"x" * 21_000_000}"',
    "key": f'{{"{"k" * 60_000}":1}}',
}


def test_decodes_values_exceeding_default_parser_limits(frame):
    payloads = [
        f'{{"{key}": {value}, "salary": 5}}'
        for value in OVERSIZED_JSON_VALUES.values()
        for key in ("other", "age", "id")
    ]
    messages_df = frame("payload binary", [payload.encode() for payload in payloads])
    decoded_rows = (
        decode_payloads(messages_df, SCHEMA)
        .selectExpr("length(id)", "age", "salary")
        .collect()
    )
    expected_lengths = [
        length
        for value in OVERSIZED_JSON_VALUES.values()
        for length in (None, None, len(value.strip('"')))
    ]
    assert decoded_rows == [(length, None, 5) for length in expected_lengths]

    assert (
        decode_faults(messages_df, SCHEMA).drop("payload").collect()
        == [("wrong_type", ["age"])] * 4
    )
    kind_counts = (
        count_field_kinds(messages_df, profile_schema("age"))
        .select("json_kind", "message_count")
        .collect()
    )
    assert dict(kind_counts) == {
        "absent": 8,
        "array": 1,
        "other_number": 1,
        "string": 1,
        "object": 1,
    }
    key_usage_df = summarize_key_usage(
        messages_df.selectExpr(
            "*", "'web' AS sender", "localtimestamp() AS received_at"
        ),
        [],
    )
    assert dict(key_usage_df.select("key_name", "message_count").collect()) == {
        "other": 4,
        "age": 4,
        "id": 4,
        "salary": 12,
    }


def test_oversized_json_is_parseable_unless_malformed(frame):
    parseable = [
        *OVERSIZED_JSON_VALUES.values(),
        f" {DEEPLY_NESTED_JSON} and more]",
        f"['a]', {DEEPLY_NESTED_JSON}]",
    ]
    malformed = [
        DEEPLY_NESTED_JSON[:-1],
        f"[{DEEPLY_NESTED_JSON},]",
        f"[{DEEPLY_NESTED_JSON} 1]",
        f'{{"a": {DEEPLY_NESTED_JSON}',
        OVERSIZED_JSON_VALUES["key"][:-1],
    ]
    malformed += ["word " * 500, "}" * 2000]
    results = (
        frame("text string", parseable + malformed)
        .select(is_json_parseable(col("text")))
        .collect()
    )
    assert [is_parseable for (is_parseable,) in results] == [True] * len(parseable) + [
        False
    ] * len(malformed)


def test_string_fields_preserve_number_formatting(frame):
    json_values = [
        "12345678901234567890.123",
        "20000000.0",
        "1.50",
        "-1e3",
        "1e999",
        '{"a": [1.10, "x, ]"], "b": {}}',
    ]
    payloads = [
        f'{{"age": 7, "meta": {{"id": 1}}, "\\u0069d" : {value} }}'.encode()
        for value in [*json_values, '"1.50\\n"']
    ]
    decoded_rows = (
        decode_payloads(frame("payload binary", payloads), SCHEMA)
        .select("id", "age")
        .collect()
    )
    assert decoded_rows == [
        (text, 7)
        for text in [*json_values[:-1], '{"a":[1.10,"x, ]"],"b":{}}', "1.50\n"]
    ]


def test_tries_fallback_keys_in_order_and_parses_quoted_numbers_strictly(frame):
    cases = {
        b'{"ID": "b", "key": "c", "age": "7", "salary": "-1.5e2"}': ("b", 7, -150),
        b'{"id": null, "ID": null, "key": 1.50, "age": "7.0", "salary": " 5"}': (
            "1.50",
            None,
            None,
        ),
        b'{"id": "a", "ID": "b", "age": "07", "salary": "NaN"}': ("a", None, None),
        b'{"age": "2147483648", "salary": "5\\n"}': NULL_FIELDS,
        b'{"ID": "b", "age": "7", ': NULL_FIELDS,
    }
    messages_df = frame("payload binary", cases)
    decoded_df = decode_payloads(
        messages_df, SCHEMA, other_keys={"id": ["ID", "key"]}, quoted_numbers=True
    )
    assert [row[1:] for row in decoded_df.collect()] == list(cases.values())
