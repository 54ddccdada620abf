"""Split arbitrarily large hash buckets into work units of bounded size.

The members of a bucket are partitioned into blocks. A tile pairs a block with another block or with itself, so
each pair of members maps to one tile. Buckets are never truncated.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rowgate.llm.arrays import GOLDEN_RATIO_64, union_find, mix
from rowgate.llm.tasks import make_record_batch

TILE = ("bucket", "low", "high")


def assign_random_block(n_blocks: Column) -> Column:
    """Hash each ``node`` to a block, independently for each ``bucket``."""
    return pmod(xxhash64("node", "bucket"), n_blocks)


def replicate_to_tiles(
    members_df: DataFrame, *, whole: Column, in_main: Column
) -> DataFrame:
    """Assign each member a ``block`` and replicate it to every tile that includes that block.

    Where ``whole`` is true, the bucket is a single tile. Otherwise, ``in_main`` members need no comparison with each
    other: they are spread over ``n_main`` blocks, which pair only with the ``n_other`` blocks of the remaining members.
    """
    n_main = col("n_main")
    n_other = col("n_other")
    block = (
        when(whole, 0)
        .when(in_main, n_other + assign_random_block(n_main))
        .otherwise(assign_random_block(n_other))
    )
    n_partners = when(whole, 1).when(in_main, n_other).otherwise(n_other + n_main)
    return (
        members_df.withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner")
    )


def cluster_tiles(
    nodes: np.ndarray,
    offsets: np.ndarray,
    filter_similar: Callable[[np.ndarray, int], np.ndarray],
) -> pa.RecordBatch:
    """Cluster similar rows within each tile and return ``cluster``, ``size`` and ``node`` for each member.

    Each row is compared with the later rows of its tile, one step at a time, vectorized across all tiles.
    ``filter_similar(rows, step)`` returns the subset of ``rows`` similar to the row ``step`` positions ahead.
    A cluster's id is a hash of its members, so it is the same in every bucket that finds it. Singletons are dropped.
    """
    tile_ends = np.repeat(offsets[1:], np.diff(offsets))
    roots = np.arange(len(nodes))
    rows = np.arange(len(nodes))
    for step in range(1, np.diff(offsets).max()):
        rows = rows[rows + step < tile_ends[rows]]
        matched_rows = filter_similar(rows[roots[rows] != roots[rows + step]], step)
        if len(matched_rows):
            roots = union_find(roots, matched_rows, matched_rows + step)

    cluster_ids = np.zeros(len(nodes), np.uint64)
    sizes = np.bincount(roots)[roots]
    np.add.at(cluster_ids, roots, mix(nodes.view(np.uint64) + GOLDEN_RATIO_64))
    return make_record_batch(cluster=cluster_ids[roots], size=sizes, node=nodes).filter(
        sizes > 1
    )
