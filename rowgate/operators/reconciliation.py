"""Reconciliation checks that every source row is stored exactly once."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit

from rowgate.functions.columns import column
from rowgate.operators.scoring import STATUS, VALID


def reconcile(
    source_df: DataFrame,
    layers: Mapping[str, DataFrame],
    key_column: str,
    date_column: str,
) -> DataFrame:
    """Reconcile stored layers with their source on ``key_column``, which uniquely identifies a source row.

    Returns, per date: ``source_rows``, ``<layer>_rows`` for each layer, ``lost`` (in no layer), ``doubled``
    (stored more than once), ``unknown`` (stored, but not in the source) and ``balanced``. A row is
    counted under its source date, or under its stored date if it is missing from the source.

    All inputs are aggregated to key counts in one shuffle, which avoids join fan-out on duplicate keys.
    """
    datasets = {"source": source_df, **layers}
    tagged_dfs = [
        df.select(
            column(key_column).alias("key"),
            column(date_column).alias("day"),
            lit(index).alias("side"),
        )
        for index, df in enumerate(datasets.values())
    ]
    key_counts_df = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("key")
        .agg(
            expr("coalesce(min(day) FILTER (WHERE side = 0), min(day))").alias(
                date_column
            ),
            expr("count_if(side > 0) AS stored"),
            *(
                expr(f"count_if(side = {index})").alias(f"{name}_rows")
                for index, name in enumerate(datasets)
            ),
        )
    )
    daily_counts_df = key_counts_df.groupBy(column(date_column)).agg(
        *(F.sum(column(f"{name}_rows")).alias(f"{name}_rows") for name in datasets),
        expr("count_if(stored = 0) AS lost"),
        expr("count_if(stored > 1) AS doubled"),
        expr("count_if(source_rows = 0) AS unknown"),
    )
    return daily_counts_df.withColumn(
        "balanced", expr("lost = 0 AND doubled = 0 AND `unknown` = 0")
    )


def offset_coverage(messages_df: DataFrame) -> DataFrame:
    """Summarize stored offsets per ``log_partition`` to show how many messages were lost before being consumed.

    Returns ``processed``, ``valid_rows``, ``first_offset``, ``last_offset`` and ``lost_offsets``
    (the number of offsets missing between the first and the last).
    """
    first_offset = F.min("log_offset")
    last_offset = F.max("log_offset")
    return messages_df.groupBy("log_partition").agg(
        count("*").alias("processed"),
        count_if(col(STATUS) == VALID).alias("valid_rows"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset - count_distinct("log_offset") + 1).alias(
            "lost_offsets"
        ),
    )
