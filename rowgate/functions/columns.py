"""Helpers for column names, data types and literals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from decimal import Decimal
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

TIME_TYPES = (DateType, TimestampType, TimestampNTZType)
FLOATING_TYPES = (FloatType, DoubleType)
SCALAR_TYPES = (StringType, NumericType, BooleanType, *TIME_TYPES)

_TYPE_CATEGORIES = (
    (StringType, "string"),
    (IntegralType, "integer"),
    (NumericType, "numeric"),
    (TIME_TYPES, "date"),
    (BooleanType, "boolean"),
    (ArrayType, "array"),
    (StructType, "struct"),
)


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column ``name``, treating dots as part of the name."""
    return col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    return [column(name) for name in names]


def build_struct(**fields: Any) -> Column:
    """Build a struct from named columns or literals."""
    return F.struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator that explodes each input row into one row per field-to-value mapping in ``records``."""
    return inline(array(*(build_struct(**fields) for fields in records)))


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive ``struct`` expression into one column per field.

    Filters cannot be pushed down through the generator, so the struct is evaluated once however its fields are used.
    """
    return inline(array(struct))


def type_category(data_type: DataType) -> str:
    """Return the category of ``data_type``, ignoring nested element and field types."""
    return next(
        (
            name
            for type_classes, name in _TYPE_CATEGORIES
            if isinstance(data_type, type_classes)
        ),
        "generic",
    )


def is_comparable(data_type: DataType) -> bool:
    """Check whether Spark can group and sort by this type, i.e. it contains no map or variant."""
    if isinstance(data_type, ArrayType):
        return is_comparable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(is_comparable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))


def is_number(value: Any) -> bool:
    return isinstance(value, (int, float, Decimal)) and not isinstance(value, bool)


def number_literal(value: int | float | Decimal) -> Column:
    """Convert a Python number to a literal. Integers outside the 64-bit range become doubles."""
    if isinstance(value, int) and not -(2**63) <= value < 2**63:
        value = float(Decimal(value))
    return lit(value)


def typed_literal(value: Any, data_type: DataType) -> Column:
    """Convert a rule parameter to a literal that can be compared with a column of ``data_type``.

    Raises ``ValueError`` on the driver if they are incompatible, rather than letting a cast fail in a task.
    """
    if value is None:
        return lit(None)
    try:
        if isinstance(data_type, StringType) and (
            is_number(value) or isinstance(value, (str, dt.date))
        ):
            return lit(str(value))
        if isinstance(data_type, NumericType) and is_number(value):
            return number_literal(value)
        if isinstance(data_type, NumericType) and isinstance(value, str):
            parsed = Decimal(value)
            fits_precision = (
                parsed.is_finite()
                and len(f"{parsed.copy_abs():f}".replace(".", "").lstrip("0")) <= 38
            )
            return lit(
                parsed
                if fits_precision and parsed.as_tuple().exponent >= -38
                else float(parsed)
            )
        if isinstance(data_type, BooleanType) and isinstance(value, bool):
            return lit(value)
        if isinstance(data_type, TIME_TYPES) and isinstance(value, (str, dt.date)):
            parse = (
                dt.date.fromisoformat
                if isinstance(data_type, DateType)
                else dt.datetime.fromisoformat
            )
            return lit(parse(str(value)).isoformat()).cast(data_type.simpleString())
    except (ValueError, ArithmeticError):
        pass
    raise ValueError(
        f"{value!r} cannot be compared with a column of type {data_type.simpleString()}"
    )
