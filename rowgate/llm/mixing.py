"""Mix data sources according to target weights using a low-discrepancy schedule.

Training data is a sequence of slots, each holding one fixed-size block of tokens. Slot ``n`` is assigned to the
source whose cumulative weight interval contains the fractional part of ``n`` times the golden ratio,
so every contiguous range of slots matches the weights to within a few blocks. The ``k``-th slot of a
source gets the ``k``-th block of that source's shuffled documents.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from rowgate.llm.arrays import GOLDEN_RATIO_64
from rowgate.llm.frames import (
    wrap_rows_in_struct,
    deduplicate_by_id,
    materialize_result,
)
from rowgate.llm.tasks import make_arrow_udf, text_function
from rowgate.llm.words import WordSpans

# A source-to-weight mapping, or a function that builds one from the source names (in code point order, null last).
Weights = (
    Mapping[str | None, float]
    | Callable[[list[str | None]], Mapping[str | None, float]]
)

# The plan has one row per source and is broadcast, so exceeding this limit raises an error.
MAX_SOURCES = 100_000

# Small corpora use smaller blocks so that a single block has little effect on a source's share.
_MIN_SLOTS_PER_SOURCE = 1024


@dataclass(frozen=True)
class MixPlan:
    """The contents and ordering of a data mix.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size`` and ``target`` (the source's token budget).
    ``schedule`` has one row per document span in a block: ``slot`` and ``offset`` give its output position,
    and ``source``, ``doc_id``, ``epoch``, ``start`` and ``length`` identify its tokens.
    """

    documents: DataFrame
    schedule: DataFrame
    block_size: int

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of tokens each contributes to the mix, including repeats."""
        token_counts = self.schedule.groupBy("doc_id").agg(
            F.sum("length").alias("taken")
        )
        return self.documents.join(token_counts, "doc_id", "left").fillna({"taken": 0})

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` unchanged, once per occurrence in the mix.

        A document truncated by its source's last block counts if at least half of it is scheduled.
        """
        repeat_counts = self.usage().where("taken > 0 AND 2 * taken >= size")
        repeat_counts = repeat_counts.selectExpr(
            "doc_id", "(2 * taken + size) div (2 * size) AS n"
        )
        rows = wrap_rows_in_struct(deduplicate_by_id(docs)).join(
            repeat_counts.hint("shuffle_hash"), "doc_id"
        )
        return rows.select("row", explode(sequence(lit(1), "n"))).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    size: Column | None = None,
    total: int | None = None,
    max_epochs: int = 3,
    block_size: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total`` tokens (default: the corpus size) across the values of the ``source`` column.

    ``size`` is a document's token count and defaults to its word count. Each source is capped at ``max_epochs``
    epochs, and any shortfall is redistributed to the others by weight. Sources without a weight are not sampled.

    Null is treated as a regular source. Null or empty texts have size 0 and are never scheduled, and long texts span
    multiple blocks. Rows with a null id are dropped and the rest are deduplicated by id. Other columns
    are ignored, and empty input returns an empty mix. The result depends on ``seed``, not on partitioning.
    """
    if max_epochs < 1 or block_size < 1:
        raise ValueError("max_epochs and block_size must be positive")
    spark = docs.sparkSession
    if size is None:
        size = text_function(
            lambda texts: pa.array(WordSpans.of(texts).counts), "long"
        )(col("text").cast("string"))
    doc_sizes = deduplicate_by_id(docs).select(
        col("doc_id").cast("long").alias("doc_id"),
        col("source").cast("string").alias("source"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    doc_sizes = materialize_result(doc_sizes, "mix-sizes")

    plan = _plan_sources(doc_sizes, weights, total, max_epochs)
    targets = plan["target"].to_numpy()
    token_budget = round(targets.sum())
    block_size = max(
        1, min(block_size, token_budget // (_MIN_SLOTS_PER_SOURCE * max(len(plan), 1)))
    )
    planned_docs = doc_sizes.join(
        broadcast(spark.createDataFrame(plan)), col("source").eqNullSafe(col("name"))
    )

    slots = _rank_slots(spark, targets, -(-token_budget // block_size))
    schedule = slots.join(
        _split_into_blocks(planned_docs, block_size, seed), ["source_no", "block"]
    )
    schedule = schedule.select(
        "slot", "offset", "source", "doc_id", "epoch", "start", "length"
    )
    return MixPlan(
        planned_docs.select("doc_id", "source", "size", "source_size", "target"),
        schedule,
        block_size,
    )


def allocate_capped_shares(
    total: int, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the entries still below their caps."""
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite and not negative")
    exact_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    shares = [Fraction(0)] * len(weights)
    remaining = Fraction(total)
    remaining_weight = sum(exact_weights.values())
    for index in sorted(
        exact_weights, key=lambda index: caps[index] / exact_weights[index]
    ):
        shares[index] = min(
            Fraction(caps[index]), remaining * exact_weights[index] / remaining_weight
        )
        remaining = remaining - shares[index]
        remaining_weight = remaining_weight - exact_weights[index]
    return shares


def cycle_weights(*pattern: float) -> Weights:
    """Return a function that assigns the weights in ``pattern`` to sources round-robin."""
    return lambda sources: dict(zip(sources, itertools.cycle(pattern)))


def _plan_sources(
    doc_sizes: DataFrame, weights: Weights, total: int | None, max_epochs: int
) -> pa.Table:
    source_stats = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("size"), count("*").alias("n_docs")
    )
    sources = source_stats.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"cannot mix more than {MAX_SOURCES} sources; group them first"
        )
    names = [source.source for source in sources]
    sizes = [source.size for source in sources]
    source_weights = weights(names) if callable(weights) else weights
    targets = allocate_capped_shares(
        sum(sizes) if total is None else total,
        [source_weights.get(name, 0) for name in names],
        [max_epochs * size for size in sizes],
    )
    return pa.table(
        {
            "name": pa.array(names, pa.string()),
            "source_no": pa.array(range(len(names)), pa.int64()),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
            "epochs": pa.array(
                [
                    math.ceil(target / max(size, 1))
                    for target, size in zip(targets, sizes)
                ],
                pa.int32(),
            ),
            "n_parts": pa.array(
                [math.isqrt(source.n_docs) for source in sources], pa.int64()
            ),
        }
    )


def _rank_slots(spark: SparkSession, targets: np.ndarray, n_slots: int) -> DataFrame:
    """Assign each ``slot`` a ``source_no`` and a ``block``, its zero-based rank within that source."""
    cumulative = np.cumsum(targets)

    def assign_sources(slots: pa.Array) -> pa.Array:
        fractions = (
            ((slots.to_numpy().astype(np.uint64) + 1) * GOLDEN_RATIO_64) >> 12
        ) / 2.0**52
        return pa.array(
            np.searchsorted(cumulative, fractions * cumulative[-1], side="right")
        )

    # Make the join key non-nullable so Spark does not evaluate the UDF a second time for a null check.
    source_no = coalesce(make_arrow_udf(assign_sources, "long")("id"), lit(0))
    partition = expr(f"id div {math.isqrt(n_slots * len(targets)) + 1}")
    slots = spark.range(n_slots).select(
        col("id").alias("slot"), source_no.alias("source_no"), partition.alias("part")
    )
    return _with_prefix_sum(slots, lit(1), order=["slot"]).withColumnRenamed(
        "before", "block"
    )


def _split_into_blocks(
    planned_docs: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Concatenate each source's documents, reshuffled for every epoch, and split the token stream into blocks."""
    doc_epochs = (
        planned_docs.where("size > 0 AND epochs > 0")
        .withColumn("epoch", explode(expr("sequence(0, epochs - 1)")))
        .withColumn("draw", xxhash64("doc_id", "epoch", lit(seed)))
        .withColumn("part", expr("epoch * n_parts + pmod(draw, n_parts)"))
        .select("source_no", "part", "draw", "source", "doc_id", "epoch", "size")
    )
    blocks = expr(
        f"sequence(before div {block_size}, (before + size - 1) div {block_size})"
    )
    block_start = col("block") * block_size
    start = greatest("before", block_start)
    end = least(col("before") + col("size"), block_start + block_size)
    return (
        _with_prefix_sum(doc_epochs, col("size"), order=["draw", "doc_id"])
        .withColumn("block", explode(blocks))
        .withColumns(
            {
                "offset": start - block_start,
                "start": start - col("before"),
                "length": end - start,
            }
        )
    )


def _with_prefix_sum(rows: DataFrame, value: Column, order: list[str]) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` per source, ordered by ``part`` and then ``order``.

    One window runs within each ``part`` and another over their totals, so no window partition holds an entire source.
    """

    def cumulative_window(*keys: str) -> WindowSpec:
        return Window.partitionBy(*keys).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    totals = rows.groupBy("source_no", "part").agg(F.sum(value).alias("total"))
    partition_offset = F.sum("total").over(
        cumulative_window("source_no").orderBy("part")
    ) - col("total")
    local_offset = (
        F.sum(value).over(cumulative_window("source_no", "part").orderBy(*order))
        - value
    )
    with_offsets = rows.join(
        totals.select("source_no", "part", partition_offset.alias("base")),
        ["source_no", "part"],
    )
    return with_offsets.withColumn("before", col("base") + local_offset).drop(
        "base", "part"
    )
