"""Compute the statistics required by a table's rules in as few passes as possible."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    first,
    isnotnull,
    lit,
    struct,
    when,
)

from rowgate.functions.columns import columns
from rowgate.operators.binding import Operand
from rowgate.operators.frequencies import OCCURRENCES, TAG, UnpivotedColumns
from rowgate.operators.ordering import ROW_COUNT, Trend, check_trends
from rowgate.operators.overlap import count_overlap
from rowgate.operators.quantiles import QuantileRequest, exact_quantiles
from rowgate.rules import RuleError

_TREND_PARTS = ("step_count", "violations", "first_violation")


class Measures:
    """Registers the statistics that rules need and returns columns that resolve against ``frame()``.

    Simple aggregates from all rules share one scan, as do all value frequency statistics, all exact
    quantiles, and all trends with the same ordering. Each pass reads only the columns it needs.
    With ``one_scan``, distinct counts run with the simple aggregates, which shuffles more but reads less.
    """

    def __init__(
        self, rows: DataFrame, by: Sequence[str] = (), *, one_scan: bool = False
    ) -> None:
        self._rows = rows
        self._one_scan = one_scan
        self._by = list(by)
        self._numbers = itertools.count()
        self._aggregates: list[Column] = []
        self._conditions: dict[str, Column] = {}
        self._own_passes: list[DataFrame] = []
        self._stack = UnpivotedColumns()
        self._tags: dict[str, int] = {}
        self._over_values: list[Column] = []
        self._series: dict[str, Column] = {}
        self._quantiles: dict[str, QuantileRequest] = {}
        self._trends: dict[str, tuple[Column, list[Trend]]] = {}
        self._overlaps: dict[str, tuple[str, Column]] = {}
        self.row_count = _coalesce_zero(col(ROW_COUNT))

    def aggregate(self, expression: Column) -> Column:
        """Register an aggregate. Its partial results must be small and mergeable."""
        name = self._new_name()
        self._aggregates.append(expression.alias(name))
        return col(name)

    def count(self, expression: Column) -> Column:
        """Register a count aggregate that defaults to 0 for empty groups."""
        return _coalesce_zero(self.aggregate(expression))

    def true_counts(
        self, conditions: Sequence[Column], over: DataFrame | None = None
    ) -> Column:
        """Return an array column with the number of rows that satisfy each of the ``conditions``.

        ``over`` is the input joined with other tables. It is aggregated in a separate pass so that
        only the columns these conditions need go through the joins.
        """
        aliased = {self._new_name(): condition for condition in conditions}
        counts = expr(
            f"CAST(array({', '.join(f'count(if({name}, 1, NULL))' for name in aliased)}) AS array<bigint>)"
        )
        if not aliased:
            return counts
        if over is None:
            self._conditions.update(aliased)
            return self.aggregate(counts)
        name = self._new_name()
        self._own_passes.append(
            over.withColumns(aliased)
            .groupBy(*columns(self._by))
            .agg(counts.alias(name))
        )
        return col(name)

    def values_of(self, operand: Operand) -> tuple[Column, Column]:
        """Return a column's distinct values and their frequencies, for aggregation with ``over_values``.

        The frequency is null on unpivoted rows that belong to other columns.
        """
        self._require_stored_rows()
        if operand.name not in self._tags:
            self._tags[operand.name] = self._stack.add(
                operand.comparable().value, operand.type
            )
        tag = self._tags[operand.name]
        return self._stack.value(tag), expr(f"if({TAG} = {tag}, {OCCURRENCES}, NULL)")

    def over_values(self, expression: Column) -> Column:
        name = self._new_name()
        self._over_values.append(expression.alias(name))
        return col(name)

    def distinct_count(self, operand: Operand) -> Column:
        """Return the exact count of distinct non-null values."""
        if self._one_scan:
            return self.count(count_distinct(operand.value))
        value, occurrences = self.values_of(operand)
        return _coalesce_zero(
            self.over_values(F.count(when(isnotnull(value), occurrences)))
        )

    def quantile(
        self, operand: Operand, fraction: float
    ) -> tuple[Column, Column, Column]:
        """Return the exact lower and upper values around the ``fraction`` quantile, and the column's value count."""
        self._require_stored_rows()
        self._series.setdefault(operand.name, operand.value)
        request = QuantileRequest(
            list(self._series).index(operand.name), float(fraction)
        )
        name = self._new_name()
        self._quantiles[name] = request
        return (
            col(f"{name}.lower"),
            col(f"{name}.upper"),
            _coalesce_zero(col(f"{name}.n")),
        )

    def trend(
        self, operand: Operand, order_by: Operand, increasing: bool
    ) -> tuple[Column, Column, Column]:
        """Return the step count along ``order_by``, the trend violation count, and the first violation's sort key."""
        self._require_stored_rows()
        trend = Trend(self._new_name(), operand.value, increasing)
        self._trends.setdefault(order_by.name, (order_by.value, []))[1].append(trend)
        step_count, violations, first_violation = (
            col(f"{trend.name}.{field}") for field in _TREND_PARTS
        )
        return _coalesce_zero(step_count), _coalesce_zero(violations), first_violation

    def overlap(
        self, cache_key: str, key: Column, ref_df: DataFrame, with_null: bool
    ) -> tuple[Column, Column, Column]:
        """Return the distinct counts of a column, a reference set, and their intersection.

        Requests with the same ``cache_key`` share one pass.
        """
        self._require_stored_rows()
        if cache_key not in self._overlaps:
            name = self._new_name()
            overlap_df, expected_count = count_overlap(
                self._rows, key, ref_df, name, self._by, with_null=with_null
            )
            self._own_passes.append(overlap_df)
            self._overlaps[cache_key] = name, expected_count
        name, expected_count = self._overlaps[cache_key]
        return (
            _coalesce_zero(col(f"{name}.actual")),
            expected_count,
            _coalesce_zero(col(f"{name}.common")),
        )

    def frame(self, expected_groups: DataFrame | None = None) -> DataFrame:
        """Return one row per group with all registered statistics.

        ``expected_groups`` lists groups to include even if they have no input rows.
        """
        keys = columns(self._by)
        # Each of these passes covers every group and yields its row count, so no separate count scan is needed.
        count_passes = []
        if self._aggregates or not (self._over_values or self._trends):
            grouped = self._rows.withColumns(self._conditions).groupBy(*keys)
            count_passes.append(
                grouped.agg(expr(f"count(*) AS {ROW_COUNT}"), *self._aggregates)
            )
        if self._over_values:
            row_count = expr(f"sum(if({TAG} = 0, {OCCURRENCES}, 0)) AS {ROW_COUNT}")
            count_passes.append(
                self._stack.counted(self._rows, self._by)
                .groupBy(*keys)
                .agg(row_count, *self._over_values)
            )
        count_passes += [
            check_trends(self._rows, order_by, trends, self._by)
            for order_by, trends in self._trends.values()
        ]

        passes = [
            count_passes[0],
            *(df.drop(ROW_COUNT) for df in count_passes[1:]),
            *self._own_passes,
        ]
        if self._quantiles:
            passes.append(
                exact_quantiles(
                    self._rows, list(self._series.values()), self._quantiles, self._by
                )
            )
        if len(passes) == 1 and expected_groups is None:
            return passes[0]
        return self._side_by_side(passes, expected_groups)

    def _side_by_side(
        self, passes: Sequence[DataFrame], expected_groups: DataFrame | None
    ) -> DataFrame:
        """Merge the pass results into one row per group. A union and groupBy need one shuffle, unlike chained joins."""
        keys = columns(self._by)
        names = [f"_pass_{i}" for i in range(len(passes))]
        struct_dfs = [
            df.select(*keys, struct(*df.columns[len(keys) :]).alias(name))
            for df, name in zip(passes, names)
        ]
        if expected_groups is not None:
            struct_dfs.append(expected_groups.select(*keys))
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs
        )
        merged_df = union_df.groupBy(*keys).agg(
            *(first(name, ignorenulls=True).alias(name) for name in names)
        )
        return merged_df.select(*keys, *(f"{name}.*" for name in names))

    def _new_name(self) -> str:
        return f"_measure_{next(self._numbers)}"

    def _require_stored_rows(self) -> None:
        if self._rows.isStreaming:
            raise RuleError(
                "the rule needs all of a batch's rows at once and cannot be kept as a running total"
            )


def _coalesce_zero(count: Column) -> Column:
    return coalesce(count, lit(0))
