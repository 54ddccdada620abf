"""Predicates using three-valued logic: true, false, or null when an operand is null."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    isnotnull,
    lit,
    size,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND. Returns true if there are none."""
    return fold(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR. Returns false if there are none."""
    return fold(operator.or_, list(conditions) or [lit(False)])


def fold(
    combine: Callable[[Column, Column], Column], terms: Sequence[Column]
) -> Column:
    """Combine ``terms`` as a balanced tree, so that long lists do not overflow the analyzer's stack."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return combine(fold(combine, terms[:middle]), fold(combine, terms[middle:]))


def null_as_false(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false."""
    return coalesce(condition, lit(False))


def propagate_null(value: Column, result: Column | bool) -> Column:
    """Return null if ``value`` is null, otherwise ``result``."""
    return when(isnotnull(value), result)


def is_in_range(
    value: Column,
    low: Column | None,
    high: Column | None,
    *,
    strict_low: bool = False,
    strict_high: bool = False,
) -> Column:
    """Check whether ``value`` is within the bounds. A bound of ``None`` leaves that side unbounded."""
    checks = []
    if low is not None:
        checks.append(value > low if strict_low else value >= low)
    if high is not None:
        checks.append(value < high if strict_high else value <= high)
    return all_of(checks) if checks else propagate_null(value, True)


def is_in_set(value: Column, members: Sequence[Column]) -> Column:
    """Apply SQL ``IN``, returning null for a null value even when the set is empty."""
    return value.isin(list(members)) if members else propagate_null(value, False)


def all_distinct(values: Sequence[Column]) -> Column:
    """Check whether ``values`` are distinct within a row. Nulls compare equal, so the result is never null."""
    return size(array_distinct(array(*values))) == len(values)
