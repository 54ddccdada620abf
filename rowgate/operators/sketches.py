"""Approximate uniqueness over rolling windows using daily HyperLogLog (HLL) sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
)

from rowgate.functions.columns import column
from rowgate.functions.statistics import distinct_sketch


def build_daily_sketches(
    df: DataFrame, date_column: str, value_column: str
) -> DataFrame:
    """Compute each date's ``row_count`` and an HLL ``sketch`` (a few kilobytes) of its non-null values."""
    agg_exprs = count("*").alias("row_count"), distinct_sketch(
        column(value_column)
    ).alias("sketch")
    return df.groupBy(column(date_column)).agg(*agg_exprs)


def rolling_uniqueness(
    sketches_df: DataFrame, date_column: str, window_days: int = 7
) -> DataFrame:
    """Compute the row count, approximate distinct count and uniqueness ratio over a rolling window.

    Each window covers a date in ``sketches_df`` and the ``window_days - 1`` days before it.
    A value seen on several days counts once. A date may have several sketches, such as one per load.
    """
    exploded_df = sketches_df.withColumn(
        "_age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    windows_df = exploded_df.groupBy(
        date_add(column(date_column), col("_age")).alias(date_column)
    ).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        F.min("_age").alias("_age"),
    )
    uniqueness_ratio = least(col("distinct_estimate") / col("row_count"), lit(1.0))
    return (
        windows_df.where("_age = 0")
        .drop("_age")
        .withColumn("proportion", uniqueness_ratio)
    )
