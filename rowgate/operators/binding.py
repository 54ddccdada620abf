"""Validate a rule's columns and parameters against a schema before any data is read."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnan
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from rowgate.functions.columns import (
    FLOATING_TYPES,
    SCALAR_TYPES,
    TIME_TYPES,
    is_comparable,
    is_number,
    quoted,
    typed_literal,
)
from rowgate.functions.predicates import is_in_range
from rowgate.rules import Rule, RuleError

Tables = Mapping[str, DataFrame]

_REQUIRED = object()


@dataclass(frozen=True)
class Operand:
    """A column that a rule tests."""

    name: str
    value: Column
    type: DataType

    def require(
        self, allowed_types: type | tuple[type, ...], description: str
    ) -> Operand:
        if not isinstance(self.type, allowed_types):
            raise RuleError(
                f"column {self.name!r} is {self.type.simpleString()}, but the rule needs {description}"
            )
        return self

    def number(self) -> Operand:
        return self.require(NumericType, "a number column")

    def scalar(self) -> Operand:
        return self.require(SCALAR_TYPES, "a text, number, time or boolean column")

    def comparable(self) -> Operand:
        if not is_comparable(self.type):
            raise RuleError(
                f"column {self.name!r} is {self.type.simpleString()}, whose values cannot be compared"
            )
        return self

    def as_text(self) -> Column:
        return (
            self.value
            if isinstance(self.scalar().type, StringType)
            else self.value.cast("string")
        )

    def literal(self, member: Any) -> Column:
        """Convert a value set ``member`` to a literal in this column's precision, so 0.1 equals a 32-bit 0.1."""
        value = typed_literal(member, self.scalar().type)
        return value.cast("float") if isinstance(self.type, FloatType) else value


def find_operand(schema: StructType, name: str) -> Operand | None:
    """Resolve ``name`` as an exact column name, falling back to a dotted path to a nested struct field."""
    for path in ([name], name.split(".")):
        data_type: DataType | None = schema
        for field_name in path:
            has_field = (
                isinstance(data_type, StructType) and field_name in data_type.names
            )
            data_type = data_type[field_name].dataType if has_field else None
        if data_type is not None:
            return Operand(name, col(".".join(map(quoted, path))), data_type)
    return None


def is_same_type_family(*operands: Operand) -> bool:
    """Return whether Spark can compare these columns without a cast that could fail."""
    types = [operand.type for operand in operands]
    same_family = any(
        all(isinstance(dtype, family) for dtype in types)
        for family in (NumericType, TIME_TYPES)
    )
    return same_family or len({dtype.simpleString() for dtype in types}) == 1


@contextmanager
def rule_faults() -> Iterator[None]:
    """Re-raise invalid-parameter errors from expression helpers as ``RuleError``."""
    try:
        yield
    except RuleError:
        raise
    except (ValueError, ArithmeticError, TypeError, AnalysisException) as error:
        raise RuleError(str(error)) from error


@dataclass(frozen=True)
class BoundRule:
    """A rule bound to a schema. Every accessor raises ``RuleError`` for an invalid column or parameter."""

    rule: Rule
    schema: StructType
    tables: Tables | None = None

    def __post_init__(self) -> None:
        if self.rule.defect:
            raise RuleError(self.rule.defect)

    def operand(self, name: str | None = None) -> Operand:
        """Resolve the named column, defaulting to the column the rule tests."""
        name = self.rule.tested_column if name is None else name
        if name is None:
            raise RuleError("the rule names no column")
        resolved = find_operand(self.schema, name)
        if resolved is None:
            raise RuleError(f"the table has no column {name!r}")
        return resolved

    def operands(self, key: str) -> list[Operand]:
        names = self.texts(key)
        if not names:
            raise RuleError(f"{key} names no column")
        return [self.operand(name) for name in names]

    def has(self, key: str) -> bool:
        """Return whether a parameter is set. An explicit null counts as missing."""
        return self.rule.kwargs.get(key) is not None

    def number(self, key: str, default: Any = _REQUIRED) -> Any:
        return self._parameter(key, default, is_number, "a number")

    def share(self, key: str, default: float) -> float:
        return float(
            self._parameter(
                key,
                default,
                lambda value: is_number(value) and 0 <= value <= 1,
                "from 0 to 1",
            )
        )

    def flag(self, key: str, default: bool = False) -> bool:
        return self._parameter(
            key, default, lambda value: isinstance(value, bool), "true or false"
        )

    def text(self, key: str, default: Any = _REQUIRED) -> str:
        return self._parameter(
            key, default, lambda value: isinstance(value, str), "text"
        )

    def items(self, key: str, default: Any = _REQUIRED) -> list[Any]:
        return list(
            self._parameter(
                key, default, lambda value: isinstance(value, (list, tuple)), "a list"
            )
        )

    def texts(self, key: str, default: Any = _REQUIRED) -> list[str]:
        values = self.items(key, default)
        if not all(isinstance(value, str) for value in values):
            raise RuleError(f"{key} must be a list of text")
        return values

    def section(self, key: str) -> BoundRule:
        """Wrap a nested parameter mapping so it can be read with the same accessors."""
        kwargs = self._parameter(
            key, _REQUIRED, lambda value: isinstance(value, Mapping), "a mapping"
        )
        return BoundRule(Rule(self.rule.type, kwargs=kwargs), self.schema, self.tables)

    def table(self, key: str) -> DataFrame:
        name = self.text(key)
        if self.tables is None or name not in self.tables:
            raise RuleError(f"there is no table {name!r}")
        return self.tables[name]

    def members(self, operand: Operand) -> list[Column]:
        """Return the ``value_set`` parameter as literals, or an empty list if it is not set."""
        return [operand.literal(member) for member in self.items("value_set", [])]

    def stored_members(self, *operands: Operand) -> tuple[list[Column], DataFrame]:
        """Return the join keys and the reference set for ``value_set_from: {table, columns}``.

        Reference rows containing a null are dropped. Both sides are returned with matching types.
        """
        source = self.section("value_set_from")
        ref_df = source.table("table")
        ref_operands = BoundRule(source.rule, ref_df.schema).operands("columns")
        if len(ref_operands) != len(operands):
            raise RuleError(f"value_set_from must name {len(operands)} column(s)")
        keys, members = zip(
            *(_cast_to_common_type(*pair) for pair in zip(operands, ref_operands))
        )
        return list(keys), ref_df.select(
            *(value.alias(f"member_{i}") for i, value in enumerate(members))
        ).where(
            expr(" AND ".join(f"member_{i} IS NOT NULL" for i in range(len(members))))
        )

    def in_bounds(self, value: Column, data_type: DataType) -> Column:
        """Check that ``value`` is between ``min_value`` and ``max_value``; false for NaN, null for null.

        Strings are cast to numbers or dates when the bounds are numbers or dates.
        """
        bounds = [self.rule.kwargs.get("min_value"), self.rule.kwargs.get("max_value")]
        if isinstance(data_type, StringType):
            data_type = next(
                (
                    bound_type
                    for bound_type in map(_type_of_bound, bounds)
                    if bound_type
                ),
                data_type,
            )
            value = value.try_cast(data_type)
        low, high = (
            None if bound is None else typed_literal(bound, data_type)
            for bound in bounds
        )
        result = is_in_range(
            value,
            low,
            high,
            strict_low=self.flag("strict_min"),
            strict_high=self.flag("strict_max"),
        )
        # Spark sorts NaN above every number, so it must be excluded explicitly when there is no upper bound.
        return (
            result & ~isnan(value)
            if high is None and isinstance(data_type, FLOATING_TYPES)
            else result
        )

    def _parameter(
        self, key: str, default: Any, is_valid: Any, description: str
    ) -> Any:
        value = self.rule.kwargs.get(key)
        if value is None and default is _REQUIRED:
            raise RuleError(f"the parameter {key} is missing")
        if value is not None and not is_valid(value):
            raise RuleError(f"{key} must be {description}, not {value!r}")
        return default if value is None else value


def _type_of_bound(bound: Any) -> DataType | None:
    if is_number(bound):
        return DoubleType()
    if isinstance(bound, dt.date):
        return TimestampNTZType() if isinstance(bound, dt.datetime) else DateType()
    return None


def _cast_to_common_type(key: Operand, member: Operand) -> tuple[Column, Column]:
    if key.comparable().type == member.type:
        return key.value, member.value
    if isinstance(key.type, IntegralType) and isinstance(member.type, IntegralType):
        return key.value.cast("bigint"), member.value.cast("bigint")
    raise RuleError(
        f"column {key.name!r} is {key.type.simpleString()}, but its value set is {member.type.simpleString()}"
    )
