"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.frames import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` to the smallest id in its component, returned as ``target``.

    ``edges`` is a materialized table of ``(node, target)`` with ``target < node``. The smallest id of a
    component has no output row. Each iteration makes a node's smallest target its parent, reconnects its
    other targets to that parent, and applies one pointer-jumping step, so paths shrink geometrically and
    the edge count never grows. High-degree nodes are only aggregated, or joined from materialized tables,
    where Spark can split skewed join keys.
    """
    while True:
        parents = store(
            edges.groupBy("node").agg(
                F.min("target").alias("parent"), F.max("target").alias("last")
            )
        )
        rewired_edges = (
            edges.join(parents.where("parent < last"), "node")
            .where("target > parent")
            .selectExpr("target AS node", "parent AS target", "true AS moved")
        )
        grandparents = parents.selectExpr("node AS parent", "parent AS grandparent")
        shortcut_edges = parents.join(grandparents, "parent", "left").selectExpr(
            "node",
            "coalesce(grandparent, parent) AS target",
            "grandparent IS NOT NULL AS moved",
        )
        edges = store(shortcut_edges.union(rewired_edges))
        if edges.where("moved").isEmpty():
            return edges.select("node", "target")
