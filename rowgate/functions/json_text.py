"""Expressions for parsing and classifying JSON strings of any size and nesting depth."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    from_json,
    get_json_object,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from rowgate.functions.predicates import null_as_false, propagate_null

CORRUPT_RECORD_COLUMN = "_corrupt_record"

INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]*)"
NUMBER_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# Spark's JSON parser limits. Nesting depth and number length are configurable; key length is not.
DEFAULT_PARSER_LIMIT = 1000
MAX_KEY_LENGTH = 50_000

# Accept standard JSON only. In particular, a quoted "NaN" is always a string, never a number.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
_MAX_PARSER_LIMIT = str(2**31 - 1)
_UNLIMITED_SIZE_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], _MAX_PARSER_LIMIT
)

# Repetitions use possessive quantifiers to avoid backtracking and deep recursion in Java's regex engine.
_STRING_PATTERN = r"""(?s:"(?:[^"\\]++|\\.)*+"?|'(?:[^'\\]++|\\.)*+'?)"""
_TOKEN_PATTERN = rf"""{_STRING_PATTERN}|[\[\]{{}}:,]|[^\[\]{{}}:,"' \t\r\n]++"""
_KEY_CHARACTER_PATTERN = (
    r"""(?!\1)[^\\\x00-\x1f]|\\(?:\1|["\\/bfnrt]|u[0-9a-fA-F]{4})"""
)
_LONG_KEY_OR_STRING_PATTERN = rf"""(["'])(?:{_KEY_CHARACTER_PATTERN}){{{MAX_KEY_LENGTH // 2},}}+(\1\s*+:)|({_STRING_PATTERN})"""

# These nested higher-order functions are written in SQL because the Column API takes about 0.5s per plan to build them.
# 1-based positions in ``tokens`` of the first value's top-level commas and last token; null if it is unterminated.
_END_POSITIONS_SQL = """aggregate(
    tokens,
    named_struct('depth', 0, 'place', 0, 'ends', CAST(array() AS array<int>)),
    (so_far, token) -> if(so_far.place > 0 AND so_far.depth <= 0, so_far, named_struct(
        'depth', so_far.depth + int(token IN ('{', '[')) - int(token IN ('}', ']')),
        'place', so_far.place + 1,
        'ends', if(
            so_far.depth = 1 AND token IN (',', '}', ']') OR so_far.depth = 0 AND token NOT IN ('{', '['),
            array_append(so_far.ends, so_far.place + 1),
            so_far.ends))),
    so_far -> if(so_far.depth = 0, so_far.ends, NULL))"""
_FIRST_VALUE_SQL = f"array_join(slice(tokens, 1, array_max({_END_POSITIONS_SQL})), ' ')"
_MEMBERS_SQL = f"""transform(array({_END_POSITIONS_SQL}), ends -> zip_with(
    slice(array_prepend(ends, 1), 1, size(ends)),
    ends,
    (opening, closing) -> named_struct(
        'key', get(from_json('[' || get(tokens, opening) || ']', 'array<string>', map('maxStringLen', '{_MAX_PARSER_LIMIT}')), 0),
        'value', array_join(slice(tokens, opening + 3, greatest(closing - opening - 3, 0)), ''))))[0]"""

_KIND_BY_TYPE = {
    "STRING": "string",
    "VOID": "json_null",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}
_KIND_BY_FIRST_CHAR = {
    '"': "string",
    "n": "json_null",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def parse_object(text: Column, schema: StructType, **options: str) -> Column:
    """Parse ``text`` into a struct of the ``schema`` fields plus ``CORRUPT_RECORD_COLUMN``, set on any parse error.

    Keys that are too long for the parser cannot be schema fields, so they are replaced with empty keys first.
    """
    without_long_keys = regexp_replace(text, _LONG_KEY_OR_STRING_PATTERN, "$1$2$3")
    sanitized = when(octet_length(text) > MAX_KEY_LENGTH, without_long_keys).otherwise(
        text
    )
    return from_json(
        sanitized,
        _with_corrupt_record_field(schema),
        {**_STRICT_JSON_OPTIONS, **_UNLIMITED_SIZE_OPTIONS, **options},
    )


def is_json_object(text: Column, **options: str) -> Column:
    """Check whether ``text`` is a complete JSON object. Never returns null."""
    valid_result = struct(lit(None).cast("string").alias(CORRUPT_RECORD_COLUMN))
    return null_as_false(parse_object(text, StructType(), **options) == valid_result)


def is_json_parseable(text: Column) -> Column:
    """Check whether ``text`` starts with a complete JSON value of any kind. Single quotes are allowed.

    The fast path uses the default parser limits, so rejected values long enough to exceed them are parsed again.
    """
    wrapped = concat(
        lit('{"value":'), _evaluate_on_tokens(text, _FIRST_VALUE_SQL), lit("}")
    )
    is_large_value = (octet_length(text) > DEFAULT_PARSER_LIMIT) & is_json_object(
        wrapped, allowSingleQuotes="true"
    )
    return propagate_null(text, isnotnull(get_json_object(text, "$")) | is_large_value)


def object_keys(text: Column) -> Column:
    """Return the top-level keys of a JSON object, or null for any other input."""
    return when(
        is_json_object(text),
        coalesce(
            json_object_keys(text), _evaluate_on_tokens(text, _MEMBERS_SQL)["key"]
        ),
    )


def extract_raw_values(text: Column, keys: Sequence[str]) -> Column:
    """Extract the raw text of each key's value from a valid JSON object, removing only whitespace between tokens.

    Much slower than Spark's parser, which reformats fractional numbers and cannot return deeply nested values.
    """
    keys_sql = ", ".join(f"string(X'{key.encode().hex()}')" for key in keys)
    last_value_sql = (
        "try_element_at(filter(members, member -> member.key = wanted), -1).value"
    )
    values_sql = f"transform(CAST(array({keys_sql}) AS array<string>), wanted -> {last_value_sql})"
    return _evaluate_on_tokens(
        text, f"transform(array({_MEMBERS_SQL}), members -> {values_sql})[0]"
    )


def sent_kind(value: Column) -> Column:
    """Return the JSON kind of an ``extract_raw_values`` element. SQL null is ``absent``; ``integer`` means 32-bit."""
    kind = when(isnull(value), "absent")
    for first_char, name in _KIND_BY_FIRST_CHAR.items():
        kind = kind.when(value.startswith(first_char), name)
    return kind.when(isnotnull(value.try_cast("int")), "integer").otherwise(
        "other_number"
    )


def parse_variants(text: Column, keys: Sequence[str]) -> Column:
    """Parse ``keys`` into a struct of variants plus ``CORRUPT_RECORD_COLUMN``.

    Variants are built recursively, so the default parser limits stay enabled.
    """
    schema = StructType([StructField(key, VariantType()) for key in keys])
    return from_json(text, _with_corrupt_record_field(schema), _STRICT_JSON_OPTIONS)


def variant_type_prefix(value: Column) -> Column:
    """Return the first four characters of a variant's type name, which is all ``json_kind`` needs."""
    return substring(schema_of_variant(value), 1, 4)


def json_kind(value: Column, type_prefix: Column) -> Column:
    """Return a variant's JSON kind given its ``variant_type_prefix``, using the same labels as ``sent_kind``."""
    kind = when(isnull(type_prefix), "absent")
    for type_name, name in _KIND_BY_TYPE.items():
        kind = kind.when(type_prefix == type_name[:4], name)
    is_integer = when(
        type_prefix == "BIGI", isnotnull(value.cast("bigint").try_cast("int"))
    )
    return kind.when(is_integer, "integer").otherwise("other_number")


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once no matter how often ``func`` references it."""
    return transform(array(expr), func)[0]


def _with_corrupt_record_field(schema: StructType) -> StructType:
    return StructType(
        [*schema.fields, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )


def _evaluate_on_tokens(text: Column, sql: str) -> Column:
    tokens = regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    return call_function("transform", array(tokens), F.expr(f"tokens -> {sql}"))[0]
