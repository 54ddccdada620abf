"""Number parsing, date validation and pattern matching for strings, without failing tasks on malformed input."""

from __future__ import annotations

import re

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    startswith,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

# Numeric formats accepted by type checks, with optional surrounding ASCII whitespace.
_CASTABLE_INTEGER_PATTERN = r"\A\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*\z"
_NUMERAL_PATTERN = r"(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_CASTABLE_FLOAT_PATTERN = (
    rf"\A\s*(?:[+-]?(?:{_NUMERAL_PATTERN}|(?i:inf|infinity))|(?i:nan))\s*\z"
)

# Stricter formats accepted when converting strings to numbers, with optional surrounding spaces.
_PLAIN_INTEGER_PATTERN = r"\A *([+-]?[0-9]+)(?:\.[0-9]+)? *\z"
_PLAIN_NUMBER_PATTERN = r"\A *([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?) *\z"

# Matches the literal prefix after a leading ^, stopping before any character a quantifier could make optional.
_LITERAL_PREFIX_PATTERN = re.compile(r"\^([A-Za-z0-9 _@-]+)(?![?*{])")

# Matches an alternation group followed by an unbounded quantifier that can backtrack.
_REPEATED_ALTERNATION_PATTERN = re.compile(
    r"\([^()|]*\|[^()]*\)(?:[*+]|\{[0-9]+,\})(?!\+)"
)

# Maps each strftime directive to (Spark datetime pattern, regex matching the field).
_STRFTIME_DIRECTIVES = {
    "%Y": ("yyyy", "[0-9]{4}"),
    "%y": ("yy", "[0-9]{2}"),
    "%m": ("MM", "[0-9]{2}"),
    "%b": ("MMM", "[A-Za-z]{3}"),
    "%B": ("MMMM", "[A-Za-z]+"),
    "%d": ("dd", "[0-9]{2}"),
    "%j": ("DDD", "[0-9]{3}"),
    "%H": ("HH", "[0-9]{2}"),
    "%I": ("hh", "[0-9]{2}"),
    "%p": ("a", "[AaPp][Mm]"),
    "%M": ("mm", "[0-9]{2}"),
    "%S": ("ss", "[0-9]{2}"),
    "%f": ("SSSSSS", "[0-9]{6}"),
    "%z": ("XX", "Z|[+-][0-9]{4}"),
}
_STRFTIME_SHORTHANDS = {"%F": "%Y-%m-%d", "%T": "%H:%M:%S"}

# Formats Spark can parse directly: directives separated by characters with no special meaning in datetime patterns.
_SIMPLE_FORMAT_PATTERN = re.compile(r"%\w(?:[-/:., ]+%\w)*")


def is_castable(text: Column, data_type: DataType) -> Column:
    """Check whether ``text`` is castable to ``data_type``; false for null. Integer types accept a fractional part."""
    if isinstance(data_type, IntegralType):
        return isnotnull(
            _extract_or_null(text, _CASTABLE_INTEGER_PATTERN).try_cast(data_type)
        )
    if isinstance(data_type, (FloatType, DoubleType)):
        return isnotnull(text) & text.rlike(_CASTABLE_FLOAT_PATTERN)
    return isnotnull(text.try_cast(data_type))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null on failure.

    Numbers must be plain numeric literals. Integer types truncate any fractional part.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, NumericType):
        text = _extract_or_null(
            text,
            (
                _PLAIN_INTEGER_PATTERN
                if isinstance(data_type, IntegralType)
                else _PLAIN_NUMBER_PATTERN
            ),
        )
    return text.try_cast(data_type)


def matches_strftime(text: Column, strftime_format: str) -> Column:
    """Check whether ``text`` fully matches the format and is a valid date and time; false for null.

    A regex checks the structure first and extracts the fields for formats Spark cannot parse directly.
    Only matching values reach Spark's timestamp parser, which is expensive on invalid input.
    """
    expanded_format = re.sub(
        "%.",
        lambda match: _STRFTIME_SHORTHANDS.get(match[0], match[0]),
        strftime_format,
    )
    regex_parts, spark_patterns = [], []
    for token in re.findall("%.?|.", expanded_format, flags=re.DOTALL):
        if token in _STRFTIME_DIRECTIVES:
            pattern, field_regex = _STRFTIME_DIRECTIVES[token]
            spark_patterns.append(pattern)
            regex_parts.append(f"({field_regex})")
        elif token.startswith("%") and token != "%%":
            raise ValueError(f"unsupported strftime directive {token!r}")
        else:
            regex_parts.append(f"\\x{{{ord(token[-1]):x}}}")
    if not spark_patterns:
        raise ValueError(f"the format {strftime_format!r} has no directive")
    full_regex = rf"\A{''.join(regex_parts)}\z"
    if _SIMPLE_FORMAT_PATTERN.fullmatch(expanded_format):
        normalized = text
        pattern = re.sub(
            "%.", lambda match: _STRFTIME_DIRECTIVES[match[0]][0], expanded_format
        )
    else:
        replacement = " ".join(f"${group + 1}" for group in range(len(spark_patterns)))
        normalized = regexp_replace(text, full_regex, replacement)
        pattern = " ".join(spark_patterns)
    is_valid_timestamp = isnotnull(try_to_timestamp(normalized, lit(pattern)))
    return when(text.rlike(full_regex), is_valid_timestamp).otherwise(False)


def fits_like(text: Column, pattern: str) -> Column:
    """Apply SQL ``LIKE``, allowing a backslash to escape any character."""

    def unescape(match: re.Match[str]) -> str:
        if not match[1]:
            raise ValueError(f"the pattern {pattern!r} ends with an escape character")
        return match[0] if match[1] in "%_\\" else match[1]

    return text.like(re.sub(r"\\(.?)", unescape, pattern, flags=re.DOTALL))


def matches_regex(text: Column, pattern: str) -> Column:
    """Check whether ``text`` contains a match for the Java regex ``pattern``.

    The pattern is compiled on the driver first, so an invalid one raises ``ValueError`` instead of failing a task.
    If it has an anchored literal prefix, a ``startswith`` check skips regex evaluation for most values.
    """
    try:
        SparkSession.active()._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException as error:
        raise ValueError(
            f"invalid regular expression {pattern!r}: {str(error).splitlines()[0]}"
        ) from None
    prefix_match = (
        None
        if re.search(r"\||\(\?|\\Q", pattern)
        else _LITERAL_PREFIX_PATTERN.match(pattern)
    )
    return (
        startswith(text, lit(prefix_match[1])) & text.rlike(pattern)
        if prefix_match
        else text.rlike(pattern)
    )


def may_overflow_stack(pattern: str) -> bool:
    """Check whether Java's regex engine would recurse on each repetition, risking a stack overflow on long input."""
    return bool(
        _REPEATED_ALTERNATION_PATTERN.search(
            re.sub(r"\\.|\[(?:\\.|[^]\\])*\]", "x", pattern)
        )
    )


def _extract_or_null(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))
