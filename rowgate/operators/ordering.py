"""Monotonicity checks that avoid sorting the table in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from rowgate.functions.columns import columns, build_struct
from rowgate.operators.bands import compute_band_edges, with_band

ROW_COUNT = "_row_count"

_ORDER = "_order"
_SEGMENT = "_segment"


@dataclass(frozen=True)
class Trend:
    """A column expected to be non-decreasing (``rising``) or non-increasing. ``name`` is its result column."""

    name: str
    value: Column
    rising: bool

    def part(self, suffix: str) -> str:
        return f"{self.name}_{suffix}"

    def broken_by(self, start: Column, previous_end: Column) -> Column:
        return start < previous_end if self.rising else start > previous_end


def check_trends(
    df: DataFrame, order_col: Column, trends: Sequence[Trend], by: Sequence[str] = ()
) -> DataFrame:
    """Check that each trend is monotonic within each group.

    Returns one row per group with ``ROW_COUNT`` and, for each trend, a struct of ``step_count``,
    ``violations`` and ``first_violation``.

    Rows with the same ``order_col`` value form a step and may appear in any order within it. A null
    sort key comes first, and null trend values are ignored. A step is a violation if its start is
    out of order relative to the end of the previous step.

    Steps are partitioned into consecutive segments. Each segment is checked independently and
    reduced to one summary row, and the summaries are then used to check the segment boundaries.
    """
    keys = columns(by)
    segments_df = _summarize_segments(
        _partition_into_segments(
            _aggregate_steps(df, order_col, trends, keys), df, order_col, keys
        ),
        trends,
        keys,
    )
    # A group has at most one summary per band or shuffle partition, so this window is small even without keys.
    group_window = Window.partitionBy(*keys).orderBy(_SEGMENT)
    boundary_checks = {
        trend.part("seam"): trend.broken_by(
            col(trend.part("start")),
            _previous_non_null(trend.part("end"), group_window),
        )
        for trend in trends
    }
    agg_exprs = [F.sum(ROW_COUNT).alias(ROW_COUNT)]
    for trend in trends:
        boundary_violation = col(trend.part("seam"))
        first_violation = when(
            boundary_violation, col(trend.part("first_order"))
        ).otherwise(col(trend.part("first_violation")))
        result = build_struct(
            step_count=F.sum(trend.part("steps")),
            violations=F.sum(trend.part("violations")) + count_if(boundary_violation),
            first_violation=F.min(first_violation),
        )
        agg_exprs.append(result.alias(trend.name))
    return segments_df.withColumns(boundary_checks).groupBy(*keys).agg(*agg_exprs)


def _aggregate_steps(
    df: DataFrame, order_col: Column, trends: Sequence[Trend], keys: list[Column]
) -> DataFrame:
    """Compute each step's start and end values, treating its rows as sorted in the trend's direction."""
    agg_exprs = [count("*").alias(ROW_COUNT)]
    for trend in trends:
        start_agg, end_agg = (F.min, F.max) if trend.rising else (F.max, F.min)
        agg_exprs += [
            start_agg(trend.value).alias(trend.part("start")),
            end_agg(trend.value).alias(trend.part("end")),
        ]
    return df.groupBy(*keys, order_col.alias(_ORDER)).agg(*agg_exprs)


def _partition_into_segments(
    steps_df: DataFrame, source_df: DataFrame, order_col: Column, keys: list[Column]
) -> DataFrame:
    order_type = steps_df.schema[_ORDER].dataType
    if isinstance(order_type, DateType):
        # Dates have low cardinality, so all steps of a group fit in one segment.
        return steps_df.withColumn(_SEGMENT, lit(0))
    if isinstance(order_type, (TimestampType, TimestampNTZType)):
        # Time bands need only a single-column scan, whereas range partitioning would shuffle all steps again.
        with_micros_df = steps_df.withColumn(
            "_moment",
            coalesce(_to_microseconds(col(_ORDER), order_type), lit(-math.inf)),
        )
        return with_band(
            with_micros_df,
            _SEGMENT,
            "_moment",
            compute_band_edges(source_df, _to_microseconds(order_col, order_type)),
        )
    return steps_df.repartitionByRange(*keys, _ORDER).withColumn(
        _SEGMENT, spark_partition_id()
    )


def _to_microseconds(timestamp: Column, data_type: DataType) -> Column:
    """Convert a timestamp to epoch microseconds as a double that is non-decreasing in any session time zone."""
    if isinstance(data_type, TimestampType):
        return unix_micros(timestamp).cast("double")
    return (timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(20, 6)"
    ).cast("double") * 1e6


def _summarize_segments(
    steps_df: DataFrame, trends: Sequence[Trend], keys: list[Column]
) -> DataFrame:
    segment_window = Window.partitionBy(*keys, _SEGMENT).orderBy(_ORDER)
    lagged_df = steps_df.withColumns(
        {
            trend.part("before"): _previous_non_null(trend.part("end"), segment_window)
            for trend in trends
        }
    )
    agg_exprs = [F.sum(ROW_COUNT).alias(ROW_COUNT)]
    for trend in trends:
        start, end, previous_end = (
            col(trend.part(suffix)) for suffix in ("start", "end", "before")
        )
        is_first = isnotnull(start) & isnull(previous_end)
        is_violation = trend.broken_by(start, previous_end)
        agg_exprs += [
            count(start).alias(trend.part("steps")),
            count_if(is_violation).alias(trend.part("violations")),
            F.min(when(is_violation, col(_ORDER))).alias(trend.part("first_violation")),
            F.min(when(is_first, col(_ORDER))).alias(trend.part("first_order")),
            F.min(when(is_first, start)).alias(trend.part("start")),
            max_by(end, when(isnotnull(end), col("_step_no"))).alias(trend.part("end")),
        ]
    return (
        lagged_df.withColumn("_step_no", row_number().over(segment_window))
        .groupBy(*keys, _SEGMENT)
        .agg(*agg_exprs)
    )


def _previous_non_null(col_name: str, window: Window) -> Column:
    """Return the last non-null value of a column before the current row."""
    return last(col_name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
