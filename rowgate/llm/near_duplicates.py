"""Near-duplicate detection: MinHash LSH for candidates, odd sketches for filtering, exact Jaccard for verification.

Candidate pairs are never materialized. Members of an LSH bucket with similar sketches form a *cluster*, whose texts
are compared in one task that returns only a spanning forest of the verified edges. The search makes two passes:

1. Large buckets are split into blocks, and each document is verified in its two largest clusters. This is
   linear in the number of documents, and connects a group of near duplicates of any size.
2. Buckets that still span multiple components are searched exhaustively, tile by tile, but only for pairs from
   different components. This ensures that no edge that would change the result is skipped.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    expr,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
)

from rowgate.llm.arrays import (
    Ragged,
    concat_ranges,
    union_find,
    matrix_to_ragged,
    intersection_sizes,
)
from rowgate.llm.components import connected_components
from rowgate.llm.frames import (
    Store,
    wrap_rows_in_struct,
    filter_by_keys,
    select_id_and_text,
    join_by_key,
    deduplicate_by_id,
    materialize_result,
    scratch_tables,
)
from rowgate.llm.odd_sketches import OddSketcher, sketch_distance
from rowgate.llm.tasks import (
    make_record_batch,
    map_groups,
    make_struct_array,
    text_function,
)
from rowgate.llm.tiles import (
    TILE,
    cluster_tiles,
    replicate_to_tiles,
    assign_random_block,
)
from rowgate.llm.words import shingle_sets

_MAX_BLOCK_DOCUMENTS = 512


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 250_000,
    seed: int = 0,
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``
    (whether ``doc_id`` equals ``component_id``). Words are split on ASCII whitespace, with A-Z lowercased.
    ``block_shingles`` bounds the memory used per comparison and does not affect the result.

    Texts are never truncated, and a text shorter than ``shingle_words`` words forms a single shingle. Null texts
    and texts without words never match. A pair exactly at the threshold matches. Rows with a null id are dropped,
    and the rest are deduplicated by id. Other columns are ignored, and empty input returns no rows.
    """
    return _NearDuplicateSearch(
        OddSketcher(threshold, seed=seed), shingle_words, block_shingles
    ).run(deduplicate_by_id(docs))


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 250_000,
    seed: int = 0,
) -> DataFrame:
    """Return the row that :func:`find_near_duplicates` keeps from each group, with all columns unchanged."""
    docs = deduplicate_by_id(docs)
    groups = _NearDuplicateSearch(
        OddSketcher(threshold, seed=seed), shingle_words, block_shingles
    ).run(docs)
    return filter_by_keys(
        wrap_rows_in_struct(docs),
        groups.where("NOT kept").select("doc_id"),
        "left_anti",
    ).select("row.*")


@dataclass(frozen=True)
class _NearDuplicateSearch:
    sketcher: OddSketcher
    shingle_words: int
    block_shingles: int

    def run(self, docs: DataFrame) -> DataFrame:
        texts = select_id_and_text(docs).withColumnRenamed("doc_id", "node")
        with scratch_tables(docs.sparkSession, "near-duplicates") as store:
            signatures = self._sign_and_collapse(texts, store)
            representatives = signatures.where("node = first AND n_shingles > 0")
            members = self._shared_buckets(representatives, store)

            clusters = store(self._largest_clusters(members, representatives))
            components = connected_components(
                store(self._confirm(clusters, texts)), store
            )

            clusters = store(
                self._remaining_clusters(members, representatives, components, store)
            )
            if (
                not clusters.isEmpty()
                and not (edges := store(self._confirm(clusters, texts))).isEmpty()
            ):
                components = connected_components(components.union(edges), store)

            groups = signatures.join(
                components.withColumnRenamed("node", "first"), "first", "left"
            ).selectExpr(
                "node AS doc_id",
                "n_shingles",
                "coalesce(target, first) AS component_id",
            )
            return materialize_result(
                groups.withColumn("kept", expr("doc_id = component_id")),
                "near-duplicates",
            )

    def _sign_and_collapse(self, texts: DataFrame, store: Store) -> DataFrame:
        """Compute each text's signature and set ``first`` to the smallest id with an identical shingle set.

        Only these representative documents are searched.
        """
        signature_udf = text_function(
            self._sign,
            "n_shingles long, digest binary, bands array<long>, sketch binary",
        )
        signatures = store(
            texts.select("node", signature_udf("text").alias("signature")).select(
                "node", "signature.*"
            )
        )
        by_digest = signatures.where("n_shingles > 0").groupBy("digest")
        duplicates = store(
            by_digest.agg(F.min("node").alias("first"), count("*").alias("n"))
            .where("n > 1")
            .drop("n")
        )
        signatures = signatures.join(duplicates, "digest", "left").withColumn(
            "first", coalesce("first", "node")
        )
        return store(signatures.drop("digest"))

    def _shared_buckets(self, representatives: DataFrame, store: Store) -> DataFrame:
        """Return one row per document and band, excluding singleton buckets."""
        min_weight = max(1, self.block_shingles // _MAX_BLOCK_DOCUMENTS)
        max_weight = max(1, self.block_shingles // 4)
        weight = least(greatest("n_shingles", lit(min_weight)), lit(max_weight))
        members = representatives.select(
            "node", weight.alias("weight"), posexplode("bands").alias("band", "bucket")
        )
        buckets = members.groupBy("bucket").agg(
            count("*").alias("n"),
            ceil(F.sum("weight") / self.block_shingles).alias("n_blocks"),
        )
        return store(members.join(store(buckets.where("n > 1").drop("n")), "bucket"))

    def _largest_clusters(
        self, members: DataFrame, representatives: DataFrame
    ) -> DataFrame:
        """Return each document's two largest clusters.

        Blocks are assigned independently for each bucket, so clusters overlap and merge into larger components.
        """
        block = assign_random_block(col("n_blocks"))
        tiles = members.join(
            representatives.select("node", "sketch"), "node"
        ).withColumns(
            {
                "low": block,
                "high": block,
                "component": col("node"),
                "earlier": array().cast("array<long>"),
            }
        )
        size_window = Window.partitionBy("node").orderBy(desc("size"), "cluster")
        ranked = self._clusters(tiles).withColumn(
            "rank", dense_rank().over(size_window)
        )
        return ranked.where("rank <= 2").select("cluster", "node").distinct()

    def _remaining_clusters(
        self,
        members: DataFrame,
        representatives: DataFrame,
        components: DataFrame,
        store: Store,
    ) -> DataFrame:
        """Return clusters that cover every candidate pair from different components.

        The largest component of a split bucket gets dedicated blocks, which are compared only with the other blocks.
        """
        members = members.join(components, "node", "left").withColumn(
            "component", coalesce("target", "node")
        )
        component_weights = members.groupBy("bucket", "component").agg(
            F.sum("weight").alias("weight")
        )
        bucket_stats = component_weights.groupBy("bucket").agg(
            max_by("component", "weight").alias("main"),
            ceil(F.max("weight") / self.block_shingles).alias("n_main"),
            ceil((F.sum("weight") - F.max("weight")) / self.block_shingles).alias(
                "n_other"
            ),
        )
        members = members.join(store(bucket_stats.where("n_other > 0")), "bucket")
        members = members.join(
            representatives.select("node", "sketch", "bands"), "node"
        )

        members = members.withColumn("earlier", F.slice("bands", 1, "band"))
        tiles = replicate_to_tiles(
            members, whole=col("n_blocks") == 1, in_main=col("component") == col("main")
        )
        return self._clusters(tiles).select("cluster", "node").distinct()

    def _clusters(self, tiles: DataFrame) -> DataFrame:
        tiles = tiles.select(*TILE, "node", "component", "sketch", "earlier")
        return map_groups(
            tiles, TILE, self._cluster_by_sketch, "cluster long, size long, node long"
        )

    def _confirm(self, clusters: DataFrame, texts: DataFrame) -> DataFrame:
        cluster_texts = join_by_key(texts, clusters, "node")
        return map_groups(
            cluster_texts, ["cluster"], self._link_exactly, "node long, target long"
        )

    def _sign(self, texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, self.shingle_words)
        samples = self.sketcher.sample(sets)
        return make_struct_array(
            n_shingles=sets.sizes,
            digest=pa.array(
                [xxhash.xxh3_128_digest(row) for row in sets.rows()], pa.binary()
            ),
            bands=matrix_to_ragged(self.sketcher.bands(samples)).to_lists(),
            sketch=matrix_to_ragged(self.sketcher.fold(samples)).to_binary(),
        )

    def _cluster_by_sketch(
        self, tiles: pa.RecordBatch, offsets: np.ndarray
    ) -> pa.RecordBatch:
        """Cluster documents from different components by sketch distance."""
        nodes = tiles["node"].to_numpy()
        components = tiles["component"].to_numpy()
        sketches = Ragged.from_binary(tiles["sketch"], np.uint64).values.reshape(
            len(nodes), -1
        )
        earlier_bands = Ragged.from_lists(tiles["earlier"])

        def filter_candidates(rows: np.ndarray, step: int) -> np.ndarray:
            rows = rows[components[rows] != components[rows + step]]
            rows = rows[
                sketch_distance(sketches[rows], sketches[rows + step])
                <= self.sketcher.max_distance
            ]
            return (
                rows[~_shares_earlier_band(earlier_bands, rows, rows + step)]
                if len(rows)
                else rows
            )

        return cluster_tiles(nodes, offsets, filter_candidates)

    def _link_exactly(
        self, clusters: pa.RecordBatch, offsets: np.ndarray
    ) -> pa.RecordBatch:
        nodes = clusters["node"].to_numpy()
        sets = shingle_sets(clusters["text"], self.shingle_words)
        numerator, denominator = (
            Fraction(self.sketcher.threshold)
            .limit_denominator(10**6)
            .as_integer_ratio()
        )
        roots = np.arange(len(nodes))
        for start, end in zip(offsets, offsets[1:]):
            cluster = sets.between(start, end)
            intersection = intersection_sizes(cluster)
            union = cluster.sizes[:, None] + cluster.sizes - intersection
            pairs = np.nonzero(denominator * intersection >= numerator * union)
            roots[start:end] = start + union_find(np.arange(end - start), *pairs)

        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, roots, nodes)
        return make_record_batch(node=nodes, target=min_nodes[roots]).filter(
            min_nodes[roots] < nodes
        )


def _shares_earlier_band(
    earlier: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return whether each pair of rows also shares a bucket in an earlier band, where it is already compared."""
    n_bands = np.minimum(
        *(earlier.offsets[rows + 1] - earlier.offsets[rows] for rows in (left, right))
    )
    left_idx, right_idx = (
        np.repeat(earlier.offsets[rows], n_bands) + concat_ranges(n_bands)
        for rows in (left, right)
    )
    return Ragged.of_sizes(
        earlier.values[left_idx] == earlier.values[right_idx], n_bands
    ).reduce(np.logical_or)
