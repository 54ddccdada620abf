"""Aggregate expressions that avoid overflow and precision loss across numeric types."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    log,
    nanvl,
    pmod,
    stddev_samp,
    try_divide,
    try_sum,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import DataType, DecimalType

from rowgate.functions.predicates import propagate_null, is_in_range

# 2^14 registers: about 8 KiB per sketch and a standard error below 1%.
SKETCH_PRECISION = 14

# The KLL parameter k. This size gives a rank error of about 0.5%.
MEDIAN_SKETCH_SIZE = 800


def finite_or_null(number: Column) -> Column:
    """Cast ``number`` to double, replacing NaN and infinite values with null."""
    value = number.cast("double")
    return when(F.abs(value) < math.inf, value)


def not_nan(number: Column) -> Column:
    """Cast ``number`` to double, replacing NaN with null."""
    return nanvl(number.cast("double"), lit(None))


def total(number: Column, data_type: DataType) -> Column:
    """Return the sum as a double. Decimals are summed exactly unless the result overflows 38 digits."""
    double_sum = F.sum(number.cast("double"))
    if not isinstance(data_type, DecimalType):
        return double_sum
    return coalesce(
        try_sum(number.cast(DecimalType(38, data_type.scale))).cast("double"),
        double_sum,
    )


def mean(number: Column, data_type: DataType) -> Column:
    """Return the mean as a double, avoiding the fixed scale Spark uses for decimal averages."""
    return try_divide(total(number, data_type), F.count(number))


def deviation(number: Column) -> Column:
    """Return the sample standard deviation.

    A constant column returns exactly 0, despite floating-point error from merging partial aggregates.
    """
    value = number.cast("double")
    stddev = stddev_samp(value)
    return when(F.max(value) - F.min(value) == 0, stddev * 0).otherwise(stddev)


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of non-null values, hashed first to support any type and empty strings."""
    return hll_sketch_agg(propagate_null(value, xxhash64(value)), SKETCH_PRECISION)


def distinct_estimate(value: Column) -> Column:
    return hll_sketch_estimate(distinct_sketch(value))


def approx_median(number: Column) -> Column:
    """Estimate the median of non-null doubles using a KLL sketch.

    The sketch retains a few thousand input values, and the result is always one of them.
    """
    sketch = kll_sketch_agg_double(number, lit(MEDIAN_SKETCH_SIZE))
    return when(F.count(number) > 0, kll_sketch_get_quantile_double(sketch, lit(0.5)))


def hash_to_bit(value: Column) -> Column:
    """Hash ``value`` to a 64-bit mask with a single bit set. Returns null for null input."""
    return propagate_null(
        value, call_function("shiftleft", expr("1L"), pmod(F.hash(value), lit(64)))
    )


def distinct_at_least(bitmask: Column) -> Column:
    """Return a guaranteed lower bound (at most 64) on the distinct count, given each value's ``hash_to_bit`` mask."""
    return coalesce(bit_count(bit_or(bitmask)), lit(0))


def bin_conditions(number: Column, edges: Sequence[float]) -> list[Column]:
    """Return one condition per ``[low, high)`` bin of the ascending ``edges``, including both unbounded outer bins."""
    value = not_nan(number)
    bounds = [None, *(lit(float(edge)) for edge in edges), None]
    return [
        is_in_range(value, low, high, strict_high=True)
        for low, high in pairwise(bounds)
    ]


def kl_divergence(
    counts: Sequence[Column], total_count: Column, weights: Sequence[float]
) -> Column:
    """Return the Kullback-Leibler divergence of the observed ``counts`` from the expected proportions in ``weights``.

    ``counts`` must sum to ``total_count``. Returns null if there are no values.
    """

    def kl_term(count: Column, weight: Column) -> Column:
        observed = count / total_count
        return (
            when(count == 0, 0.0)
            .when(weight == 0, math.inf)
            .otherwise(observed * log(observed / weight))
        )

    terms = zip_with(
        array(*counts), lit([float(weight) for weight in weights]), kl_term
    )
    return when(
        total_count > 0, aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    )
