"""Quantile binning: split a numeric column into ascending bands with similar row counts."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rowgate.functions.statistics import finite_or_null

MIN_BANDS = 128


def compute_band_edges(df: DataFrame, value: Column) -> list[float]:
    """Eagerly compute approximate quantile edges in one scan, so all later passes and retries use the same edges."""
    band_count = max(
        MIN_BANDS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    probabilities = [i / band_count for i in range(1, band_count)]
    edges = df.select(finite_or_null(value).alias("number")).approxQuantile(
        "number", probabilities, 0.25 / band_count
    )
    return [-math.inf, *(sorted(set(edges)) or [0.0]), math.inf]


def with_band(
    df: DataFrame, output_col: str, input_col: str, edges: list[float]
) -> DataFrame:
    """Add ``output_col`` with the band index of ``input_col``, a double column that must not contain null or NaN."""
    banded_df = Bucketizer(
        splits=edges, inputCol=input_col, outputCol=output_col
    ).transform(df)
    return banded_df.withColumn(output_col, col(output_col).cast("int"))
