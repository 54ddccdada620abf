"""Parse raw JSON messages and string columns into typed rows, and report decoding errors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode_outer,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    size,
    struct,
    to_date,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DateType,
    IntegerType,
    IntegralType,
    MapType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowgate.functions import json_text
from rowgate.functions.columns import (
    column,
    columns,
    quoted,
    build_struct,
    expand_struct_once,
)
from rowgate.functions.json_text import (
    CORRUPT_RECORD_COLUMN,
    is_json_object,
    json_kind,
    parse_object,
    extract_raw_values,
    variant_type_prefix,
)
from rowgate.functions.predicates import any_of
from rowgate.functions.text import parse_as

PAYLOAD = "payload"
ORIGINAL = "original"

_NO_VALUE_KINDS = ("unreadable", "absent", "json_null")

# Matches string fields in which the parser may have reformatted a decimal by reading it as a double.
_MAY_BE_REFORMATTED_SQL = (
    "(contains(FIELD, '.') OR contains(FIELD, 'Infinity')) AND FIELD RLIKE "
    r"""r'\A(?:-?[0-9]+\.[0-9]|"-?Infinity|[\[{](?s:.*?)(?:[0-9]\.[0-9]|Infinity))'"""
)

# JSON kinds compatible with each Spark type family. String fields accept any kind.
_COMPATIBLE_JSON_KINDS = (
    ((ByteType, ShortType, IntegerType), ("integer",)),
    (NumericType, ("integer", "other_number")),
    (BooleanType, ("boolean",)),
    (ArrayType, ("array",)),
    ((StructType, MapType), ("object",)),
    ((DateType, TimestampType, TimestampNTZType), ("string",)),
)


def decode_payloads(
    messages_df: DataFrame,
    schema: StructType,
    *,
    other_keys: Mapping[str, Sequence[str]] | None = None,
    quoted_numbers: bool = False,
) -> DataFrame:
    """Parse the UTF-8 JSON in ``payload`` and add the fields of ``schema`` as columns. No message is dropped.

    A missing value or type mismatch nulls only that field. A payload that is not a JSON object nulls all fields.
    String fields receive non-string values as raw JSON, preserving the original number formatting.

    Two optional fallbacks each cost an extra parse where a field is null: ``other_keys`` lists alternative
    keys to try for a field, in order, and ``quoted_numbers`` accepts strings that contain only a number.
    """
    collisions = {name.lower() for name in messages_df.columns} & {
        name.lower() for name in schema.names
    }
    if collisions:
        raise ValueError(
            f"the messages already have the column(s) {', '.join(sorted(collisions))}"
        )
    if unknown_fields := set(other_keys or {}) - set(schema.names):
        raise ValueError(
            f"the schema has no field(s) {', '.join(sorted(unknown_fields))}"
        )
    df = _with_object(messages_df, schema).select(
        *columns(messages_df.columns), expand_struct_once(col("_object"))
    )

    for field in schema:
        for key in (field.name, *(other_keys or {}).get(field.name, ())):
            if key != field.name:
                df = _fill_from_key(df, field, key, quoted_number=False)
            if quoted_numbers and isinstance(field.dataType, NumericType):
                df = _fill_from_key(df, field, key, quoted_number=True)
    return df


def decode_faults(messages_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the original messages that have decoding errors, with ``fault`` and ``bad_fields`` added.

    ``fault`` is ``no_payload``, ``not_object`` or ``wrong_type``. Only ``wrong_type`` populates ``bad_fields``.
    """
    corrupt_df = _with_parsed(messages_df, parse_object(_payload_text(), schema)).where(
        ~_is_well_formed()
    )
    names = [
        field.name for field in schema if not isinstance(field.dataType, StringType)
    ]
    as_strings = parse_object(
        _payload_text(), StructType([StructField(name, StringType()) for name in names])
    )

    def get_raw_values(strings: Column) -> Column:
        raw = transform(
            extract_raw_values(_payload_text(), names),
            lambda value: when(value != "null", value),
        )
        return when(
            isnull(strings[CORRUPT_RECORD_COLUMN]),
            array(*(strings[name] for name in names)),
        ).otherwise(raw)

    corrupt_df = corrupt_df.withColumn(
        "_sent",
        when(
            is_json_object(_payload_text()),
            json_text.evaluate_once(as_strings, get_raw_values),
        ),
    )
    parsed = col("_parsed")
    mismatches = [
        when(isnull(parsed[name]) & isnotnull(get("_sent", i)), name)
        for i, name in enumerate(names)
    ]
    bad_fields = array_compact(array(*mismatches).cast("array<string>"))
    error_type = (
        when(isnull(PAYLOAD), "no_payload")
        .when(isnull("_sent"), "not_object")
        .when(size(bad_fields) > 0, "wrong_type")
    )
    error_cols = expand_struct_once(
        build_struct(fault=error_type, bad_fields=bad_fields)
    )
    return corrupt_df.select(*columns(messages_df.columns), error_cols).where(
        "fault IS NOT NULL"
    )


def count_field_kinds(messages_df: DataFrame, schema: StructType) -> DataFrame:
    """Count messages by field and JSON kind, flagging kinds that are incompatible with the field's type."""
    values = {
        f"_stored_as_{i}": col("_parsed")[name] for i, name in enumerate(schema.names)
    }
    # Tokenize only the few messages that cannot be represented as variants or are not JSON objects.
    raw_kinds = transform(
        extract_raw_values(_payload_text(), schema.names), json_text.sent_kind
    )
    fallback_kinds = when(is_json_object(_payload_text()), raw_kinds).otherwise(
        lit(["unreadable"] * len(schema))
    )
    parsed_df = _with_parsed(
        messages_df, json_text.parse_variants(_payload_text(), schema.names)
    ).withColumns(
        {
            "_odd_kinds": when(~_is_well_formed(), fallback_kinds),
            **{name: variant_type_prefix(value) for name, value in values.items()},
        }
    )
    kinds = [
        coalesce(get("_odd_kinds", i), json_kind(values[name], col(name)))
        for i, name in enumerate(values)
    ]
    # Most messages share one of a few combinations of kinds, so aggregate before exploding.
    # A non-outer explode would make Spark infer a filter on the scan that parses each message dozens of times.
    counts_df = (
        parsed_df.groupBy(array(*kinds).alias("kinds"))
        .count()
        .select("count", posexplode_outer("kinds").alias("field_no", "json_kind"))
        .groupBy("field_no", "json_kind")
        .agg(F.sum("count").alias("message_count"))
    )
    mismatches = []
    for field_no, field in enumerate(schema):
        allowed = next(
            (
                names
                for family, names in _COMPATIBLE_JSON_KINDS
                if isinstance(field.dataType, family)
            ),
            None,
        )
        if allowed:
            mismatches.append(
                (col("field_no") == field_no)
                & ~col("json_kind").isin(*allowed, *_NO_VALUE_KINDS)
            )
    field_name = get(lit(schema.names), "field_no")
    wrong_type = any_of(mismatches)
    return counts_df.select(
        field_name.alias("field_name"),
        "json_kind",
        "message_count",
        wrong_type.alias("wrong_type"),
    )


def summarize_key_usage(
    messages_df: DataFrame, declared_keys: Sequence[str]
) -> DataFrame:
    """Profile each top-level JSON key: whether it is declared, message and sender counts, and first and last date."""
    # Most messages share one of a few key lists, so aggregate before exploding.
    keys = json_text.object_keys(_payload_text())
    date_col = to_date("received_at")
    key_lists_df = messages_df.groupBy(keys.alias("keys"), "sender").agg(
        count("*").alias("messages"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    )
    return (
        key_lists_df.withColumn("key_name", explode_outer(array_distinct("keys")))
        .groupBy(
            "key_name", col("key_name").isin(list(declared_keys)).alias("declared")
        )
        .agg(
            F.sum("messages").alias("message_count"),
            count_distinct("sender").alias("sender_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .where("key_name IS NOT NULL")
    )


def cast_text_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the types in ``schema``, keeping their raw values in the ``original`` struct."""
    cast_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]
    if not cast_fields:
        return df
    names = [field.name for field in cast_fields]
    parsed = struct(
        *(
            parse_as(column(field.name), field.dataType).alias(field.name)
            for field in cast_fields
        )
    )
    passthrough_cols = columns(name for name in df.columns if name not in names)
    original = struct(*columns(names)).alias(ORIGINAL)
    return df.select(*passthrough_cols, original, expand_struct_once(parsed)).select(
        *columns(df.columns), ORIGINAL
    )


def _payload_text() -> Column:
    return col(PAYLOAD).cast("string")


def _with_parsed(messages_df: DataFrame, parsed: Column) -> DataFrame:
    return messages_df.select("*", expand_struct_once(build_struct(_parsed=parsed)))


def _is_well_formed() -> Column:
    return expr(f"_parsed IS NOT NULL AND _parsed.{CORRUPT_RECORD_COLUMN} IS NULL")


def _with_object(
    messages_df: DataFrame, schema: StructType, json_col: Column | None = None
) -> DataFrame:
    """Add ``_object``, a struct of the payload's fields, which is null unless the payload is a JSON object."""
    df = messages_df.withColumn(
        "_parsed",
        parse_object(_payload_text() if json_col is None else json_col, schema),
    )
    fields = {name: f"_parsed.{quoted(name)}" for name in schema.names}
    if string_fields := [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]:
        reparse_conditions = [
            *(
                _MAY_BE_REFORMATTED_SQL.replace("FIELD", fields[name])
                for name in string_fields
            ),
            f"octet_length({PAYLOAD}) > nvl2(_parsed.{CORRUPT_RECORD_COLUMN}, {json_text.DEFAULT_PARSER_LIMIT}, {json_text.MAX_KEY_LENGTH})",
        ]
        df = df.withColumn(
            "_sent",
            when(
                expr(" OR ".join(reparse_conditions)),
                extract_raw_values(_payload_text(), string_fields),
            ),
        )
        for i, name in enumerate(string_fields):
            fields[name] = (
                f"""if(left(_sent[{i}], 1) NOT IN ('"', 'n'), _sent[{i}], {fields[name]})"""
            )
    values = expr(
        f"struct({', '.join(f'{value} AS {quoted(name)}' for name, value in fields.items())})"
    )
    # Spark returns partial results for both syntax errors and type mismatches.
    # Re-parse only the few records flagged as corrupt to distinguish the two cases.
    return df.withColumn(
        "_object",
        when(
            isnull(f"_parsed.{CORRUPT_RECORD_COLUMN}")
            | is_json_object(_payload_text()),
            values,
        ),
    )


def _fill_from_key(
    df: DataFrame, field: StructField, key: str, quoted_number: bool
) -> DataFrame:
    """Fill nulls in ``field`` from JSON ``key``, read as the field's type or, with ``quoted_number``, a numeric string."""
    schema = StructType(
        [StructField(key, StringType() if quoted_number else field.dataType)]
    )
    value = col("_object")[key]
    if quoted_number:
        pattern = (
            json_text.INTEGER_PATTERN
            if isinstance(field.dataType, IntegralType)
            else json_text.NUMBER_PATTERN
        )
        value = regexp_extract(value, rf"\A{pattern}\z", 0).try_cast(field.dataType)
    reparsed_df = _with_object(
        df, schema, when(isnull(column(field.name)), _payload_text())
    )
    return reparsed_df.withColumn(
        field.name, coalesce(column(field.name), value)
    ).select(*columns(df.columns))
