"""Exact order statistics without sorting the data or holding a group's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, posexplode, struct

from rowgate.functions.columns import columns, build_struct
from rowgate.functions.statistics import not_nan
from rowgate.operators.bands import compute_band_edges, with_band


@dataclass(frozen=True)
class QuantileRequest:
    """A request for the quantile at ``fraction`` of the numeric column at index ``series``."""

    series: int
    fraction: float


def exact_quantiles(
    df: DataFrame,
    numeric_cols: Sequence[Column],
    requests: Mapping[str, QuantileRequest],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group that has values, with a struct of ``lower``, ``upper`` and ``n`` for each request.

    Of the ``n`` values that are neither null nor NaN, ``lower`` is the one at rank
    ``ceil(fraction * n)`` and ``upper`` the one at ``floor(fraction * n) + 1``. The two differ only
    when the quantile falls between two values, as for the median of an even count.

    The first pass computes band edges. The second counts the values per band to locate each target rank.
    The third shuffles only the target bands, as counts per value, and finds the ranks with a running count.
    """
    group_key = struct(*columns(by), col("_series")).alias("_group")
    unpivoted_df = df.select(
        *columns(by),
        posexplode(array(*map(not_nan, numeric_cols))).alias("_series", "_value"),
    )
    values_df = unpivoted_df.where("_value IS NOT NULL").select(
        group_key, "_series", "_value"
    )
    banded_df = with_band(
        values_df, "_band", "_value", compute_band_edges(values_df, col("_value"))
    )

    targets_df = _locate_positions(banded_df, list(requests.values()))
    # Safe to broadcast: at most one row per column and band, regardless of table size.
    target_bands_df = broadcast(targets_df.select("_series", "_band").distinct())
    counts_df = (
        banded_df.join(target_bands_df, ["_series", "_band"], "left_semi")
        .groupBy("_group", "_band", "_value")
        .count()
    )
    cumulative_df = counts_df.withColumn(
        "_reached", _running_count(["_group", "_band"], "_value")
    )
    matched_df = cumulative_df.join(targets_df, ["_group", "_band"]).where(
        "_position > _reached - count AND _position <= _reached"
    )
    agg_exprs = []
    for index, name in enumerate(requests):
        value = expr(f"if(_request = {index}, _value, NULL)")
        count = expr(f"max(_n) FILTER (WHERE _request = {index})")
        agg_exprs.append(
            build_struct(lower=F.min(value), upper=F.max(value), n=count).alias(name)
        )
    return (
        matched_df.select("_group.*", "_request", "_value", "_n")
        .groupBy(*columns(by))
        .agg(*agg_exprs)
    )


def _locate_positions(
    banded_df: DataFrame, requests: Sequence[QuantileRequest]
) -> DataFrame:
    """Find the band that contains each requested rank, and the rank's position within that band."""
    band_counts_df = banded_df.groupBy("_group", "_series", "_band").count()
    band_counts_df = band_counts_df.withColumns(
        {
            "_before": _running_count(["_group"], "_band") - col("count"),
            "_n": F.sum("count").over(Window.partitionBy("_group")),
        }
    )
    # Use decimals because floating-point error pushes products such as 0.07 * 100 just above an integer.
    requests_sql = ", ".join(
        f"struct({index} AS _request, {request.series} AS _of, {Decimal(repr(request.fraction)):.15f}BD AS _fraction)"
        for index, request in enumerate(requests)
    )
    ranks_sql = (
        "array(greatest(ceil(_fraction * _n), 1), least(floor(_fraction * _n) + 1, _n))"
    )
    return (
        band_counts_df.selectExpr("*", f"inline(array({requests_sql}))")
        .where("_of = _series")
        .selectExpr("*", f"explode({ranks_sql}) AS _overall")
        .where("_overall > _before AND _overall <= _before + count")
        .selectExpr(
            "_group",
            "_series",
            "_band",
            "_request",
            "_n",
            "bigint(_overall - _before) AS _position",
        )
    )


def _running_count(partition_by: Sequence[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("count").over(window)
