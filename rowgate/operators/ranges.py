"""Expected ranges for numeric columns: the mean plus or minus a number of standard deviations."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    create_map,
    equal_null,
    expr,
    lit,
    try_element_at,
    when,
)

from rowgate.functions import statistics
from rowgate.functions.columns import column, columns
from rowgate.functions.predicates import all_of
from rowgate.operators.lookup import BROADCAST_BYTES, left_join_lookup, measure_keys

DEFAULT_DEVIATIONS = 3.0


def compute_expected_range(
    mean: float, stddev: float, minimum: float, num_stddevs: float
) -> tuple[float, float]:
    """Return the range around ``mean``, clamping the lower bound to 0 if ``minimum`` is non-negative."""
    low = mean - num_stddevs * stddev
    high = mean + num_stddevs * stddev
    return (max(low, 0.0) if minimum >= 0 else low), high


def learn_ranges(
    df: DataFrame,
    numeric_col: Column,
    by: Sequence[str],
    num_stddevs: float = DEFAULT_DEVIATIONS,
) -> DataFrame:
    """Compute the expected range of each group's finite values, as in ``compute_expected_range``.

    Returns ``min_value``, ``max_value`` and ``deviation``, which are all null for a group with fewer than two values.
    """
    value = statistics.finite_or_null(numeric_col)
    mean = avg(value)
    stddev = statistics.deviation(value)
    low = mean - num_stddevs * stddev
    return df.groupBy(*columns(by)).agg(
        when((low < 0) & (F.min(value) >= 0), 0.0).otherwise(low).alias("min_value"),
        (mean + num_stddevs * stddev).alias("max_value"),
        stddev.alias("deviation"),
    )


def apply_ranges(
    df: DataFrame, numeric_col: Column, ranges_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join ``min_value`` and ``max_value`` from ``ranges_df`` onto each row and add an ``in_range`` flag."""
    join_keys = [f"_range_key_{i}" for i in range(len(by))]
    bounds_df = ranges_df.select(*columns(by), "min_value", "max_value").toDF(
        *join_keys, "min_value", "max_value"
    )
    if (
        measure_keys(bounds_df, [columns(join_keys)])[0].size_in_bytes
        <= BROADCAST_BYTES
    ):
        join_condition = all_of(
            equal_null(column(name), col(key)) for name, key in zip(by, join_keys)
        )
        joined_df = df.join(broadcast(bounds_df), join_condition, "left").drop(
            *join_keys
        )
    else:
        joined_df = left_join_lookup(df, columns(by), bounds_df)
    return joined_df.withColumn(
        "in_range", numeric_col.between(col("min_value"), col("max_value"))
    )


@dataclass
class ClippedRange:
    """The running state and final result of sigma clipping one numeric series."""

    series: str
    cuts: int = 0
    kept: int = 0
    dropped: int = 0
    min_value: float | None = None
    max_value: float | None = None


@dataclass
class _Interval:
    """The current clipping bounds, with the centre and scale (``unit``) used to compute moments."""

    low: float = -math.inf
    high: float = math.inf
    centre: float = 0.0
    unit: float = 1.0


def stack_numbers(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into ``series`` (the column name) and ``value``, keeping only finite values."""
    numeric_df = df.select(
        *(statistics.finite_or_null(column(name)).alias(name) for name in col_names)
    )
    return numeric_df.unpivot([], columns(col_names), "series", "value").where(
        "value IS NOT NULL"
    )


def compute_clipped_ranges(
    values_df: DataFrame,
    series_names: Sequence[str],
    num_stddevs: float = DEFAULT_DEVIATIONS,
    max_cuts: int = 50,
) -> list[ClippedRange]:
    """Compute outlier-robust ranges by sigma clipping until convergence or ``max_cuts`` clipping rounds.

    The table is scanned once and its value counts are cached. The retained values always form an interval,
    so each iteration is one small aggregation over those counts, shared by all series that have not converged.
    """
    results = {name: ClippedRange(name) for name in series_names}
    active_intervals = {name: _Interval() for name in series_names}
    counts_df = values_df.groupBy("series", "value").count().persist()
    try:
        while active_intervals:
            moment_rows = _collect_moments(counts_df, active_intervals)
            active_intervals = {
                row.series: active_intervals[row.series]
                for row in moment_rows
                if _update_clipping_state(
                    results[row.series],
                    active_intervals[row.series],
                    row,
                    num_stddevs,
                    max_cuts,
                )
            }
    finally:
        counts_df.unpersist()
    return list(results.values())


def _collect_moments(
    counts_df: DataFrame, intervals: dict[str, _Interval]
) -> list[Row]:
    """Collect the count, min, max and first two moments about the centre for each series' retained values."""
    map_entries = (
        lit(item)
        for name, interval in intervals.items()
        for item in (name, list(astuple(interval)))
    )
    with_interval_df = counts_df.withColumn(
        "at", try_element_at(create_map(*map_entries), "series")
    ).where("at IS NOT NULL")
    clipped_df = with_interval_df.selectExpr(
        "series",
        "count",
        "at",
        "if(value BETWEEN at[0] AND at[1], value, NULL) AS value",
    ).withColumn("distance", expr("value / at[3] - at[2] / at[3]"))
    return (
        clipped_df.groupBy("series")
        .agg(
            expr("sum(count) AS all_values"),
            expr("sum(nvl2(value, count, 0)) AS kept"),
            expr("min(value) AS smallest"),
            expr("max(value) AS largest"),
            expr("sum(count * distance) AS first"),
            expr("sum(count * distance * distance) AS second"),
        )
        .collect()
    )


def _update_clipping_state(
    result: ClippedRange,
    interval: _Interval,
    moments: Row,
    num_stddevs: float,
    max_cuts: int,
) -> bool:
    """Update ``result`` and ``interval`` from a series' moments and return whether another iteration is needed."""
    result.kept, result.dropped = moments.kept, moments.all_values - moments.kept
    result.min_value = result.max_value = None
    if moments.kept < 2:
        return False
    if moments.smallest == moments.largest:
        result.min_value = result.max_value = moments.smallest
        return False

    mean_offset = moments.first / moments.kept
    sum_of_squares = moments.second - moments.first * mean_offset
    mean_estimate = (interval.centre / interval.unit + mean_offset) * interval.unit
    mean = interval.centre = min(moments.largest, max(moments.smallest, mean_estimate))
    # Badly scaled squares overflow or underflow, and a centre far from the mean causes catastrophic cancellation.
    # If so, skip clipping and recompute the moments about the refined mean, scaled to the retained values' range.
    if not (
        1e-200 < moments.second < math.inf and sum_of_squares >= 1e-4 * moments.second
    ):
        value_range = min(moments.largest - moments.smallest, sys.float_info.max)
        interval.unit = math.ldexp(0.5, math.frexp(value_range)[1])
        return True

    stddev = math.sqrt(sum_of_squares / (moments.kept - 1)) * interval.unit
    low = mean - num_stddevs * stddev
    high = mean + num_stddevs * stddev
    if result.cuts < max_cuts and (moments.smallest < low or moments.largest > high):
        result.cuts += 1
        interval.low, interval.high = max(interval.low, low), min(interval.high, high)
        return True
    result.min_value, result.max_value = compute_expected_range(
        mean, stddev, moments.smallest, num_stddevs
    )
    return False
