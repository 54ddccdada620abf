"""Near-duplicate embedding detection: cross-polytope LSH candidates, verified by double-precision cosine similarity.

Exact duplicates are collapsed first. Each vector hashes to dozens of buckets, so only its 16-byte sketch is shuffled
to them. Bucket members with similar sketches form candidate clusters, and full vectors are shuffled only to the
distinct clusters. An oversized bucket is treated as a single cluster and split into tiles.

A pair that shares several clusters is assigned to the largest, so it is counted once without being materialized:
each tile returns just a link count and one edge per vector.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from rowgate.llm.arrays import Ragged, union_find, intersection_sizes
from rowgate.llm.components import connected_components
from rowgate.llm.cross_polytope import (
    SKETCH_BITS,
    CrossPolytopeHasher,
    max_sketch_distance,
)
from rowgate.llm.frames import (
    Store,
    filter_by_keys,
    join_by_key,
    deduplicate_by_id,
    materialize_result,
    scratch_tables,
)
from rowgate.llm.tasks import (
    make_record_batch,
    make_arrow_udf,
    map_groups,
    make_struct_array,
)
from rowgate.llm.tiles import TILE, cluster_tiles, replicate_to_tiles

_SCOPE = ("scope", "dimensions")
_SKETCH = tuple(f"signs_{word}" for word in range(SKETCH_BITS // 64))
_SIGNATURE = ", ".join(
    ["digest binary", "buckets array<long>", *(f"{word} long" for word in _SKETCH)]
)

# Members sampled per block to estimate bucket sizes. The estimates affect how work is split, not which pairs match.
_COUNTED_PER_BLOCK = 32


def find_embedding_duplicates(
    vectors: DataFrame,
    *,
    threshold: float,
    within: str | None = None,
    miss: float = 1e-4,
    n_probes: int = 4,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows with cosine similarity of at least ``threshold``, with no false positives.

    Returns ``vec_id``, ``n_links`` (number of directly linked vectors), ``component_id`` (smallest id in the connected
    component) and ``kept`` (whether the two ids match). If ``within`` is set, only rows with equal values in that
    column are compared. The false negative rate is about ``miss`` at the threshold and much lower above it, regardless
    of row count. ``block_rows`` bounds memory per comparison and does not affect the result. Exact link counts take
    quadratic time in a group of distinct but mutually similar vectors; that work is distributed across tiles.

    Vectors that are null, empty or zero, contain a null or non-finite component, or have a null ``within`` value get
    no links. Vectors of different lengths are not compared. Rows with a null id are dropped and the rest are
    deduplicated by id. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    nodes = deduplicate_by_id(vectors, "vec_id").select(
        col("vec_id").cast("long").alias("node"),
        (col(within) if within else lit(0)).alias("scope"),
        array_size("embedding").alias("dimensions"),
        "embedding",
    )
    comparable = nodes.where("scope IS NOT NULL AND dimensions > 0")
    max_scope_sizes = (
        comparable.groupBy(*_SCOPE).count().groupBy("dimensions").max("count").collect()
    )
    make_hasher = partial(
        CrossPolytopeHasher.design,
        threshold=threshold,
        miss=miss,
        n_probes=n_probes,
        seed=seed,
    )
    hashers = {
        dimensions: make_hasher(dimensions, n_rows)
        for dimensions, n_rows in max_scope_sizes
    }
    signature_udf = make_arrow_udf(partial(_sign, hashers), _SIGNATURE)

    with scratch_tables(vectors.sparkSession, "embedding-duplicates") as store:
        hashed = comparable.withColumn("signature", signature_udf("embedding")).select(
            *nodes.columns, "signature.*"
        )
        hashed = store(hashed).where("digest IS NOT NULL")
        exact_groups = store(
            hashed.groupBy("scope", "digest").agg(
                F.min("node").alias("first"), count("*").alias("copies")
            )
        )
        distinct = hashed.join(
            exact_groups.selectExpr("first AS node", "copies"), "node"
        )

        clusters = _clusters(
            distinct, max_sketch_distance(threshold, miss / 100), block_rows, store
        )
        tiles = _tiles(clusters, distinct, block_rows, store)
        links = store(
            map_groups(
                tiles,
                [*_SCOPE, *TILE],
                partial(_link_similar_vectors, threshold),
                "node long, target long, n long",
            )
        )
        components = connected_components(
            links.where("target < node").select("node", "target"), store
        )
        degrees = links.groupBy("node").agg(F.sum("n").alias("n"))
        assignments = degrees.join(components, "node", "left").withColumnRenamed(
            "node", "first"
        )

        members = hashed.select("node", "scope", "digest").join(
            exact_groups, ["scope", "digest"]
        )
        members = members.join(store(assignments), "first", "left")
        groups = nodes.select("node").join(members, "node", "left")
        groups = groups.selectExpr(
            "node AS vec_id",
            "coalesce(copies - 1, 0) + coalesce(n, 0) AS n_links",
            "coalesce(target, first, node) AS component_id",
        )
        return materialize_result(
            groups.withColumn("kept", expr("vec_id = component_id")),
            "embedding-duplicates",
        )


def _clusters(
    distinct: DataFrame, max_distance: int, block_rows: int, store: Store
) -> DataFrame:
    """Return ``cluster``, ``size`` and ``node`` for each cluster member, once per bucket that yields the cluster."""
    members = distinct.select(
        "node", *_SCOPE, *_SKETCH, explode("buckets").alias("bucket")
    )
    members = members.select(
        xxhash64(*_SCOPE).bitwiseXOR(col("bucket")).alias("bucket"), "node", *_SKETCH
    )
    stride = max(1, block_rows // _COUNTED_PER_BLOCK)
    sampled = members.where(pmod(F.hash("node"), lit(stride)) == 0).groupBy("bucket")
    large_buckets = store(
        sampled.agg((stride * count("*")).alias("size")).where(col("size") > block_rows)
    )

    small_buckets = filter_by_keys(members, large_buckets.select("bucket"), "left_anti")
    candidates = map_groups(
        small_buckets,
        ["bucket"],
        partial(_filter_candidates, max_distance),
        "cluster long, size long, node long",
    )
    return candidates.union(
        join_by_key(members, large_buckets, "bucket").select("bucket", "size", "node")
    )


def _tiles(
    clusters: DataFrame, distinct: DataFrame, block_rows: int, store: Store
) -> DataFrame:
    """Replicate each vector to the tiles of its clusters, listing its larger clusters in ``earlier``.

    ``home`` is a vector's largest cluster. Vectors with the same ``home`` are already compared there, so in other
    clusters the largest such group is compared only with the remaining members. If none remain, the cluster is skipped.
    """
    ranked_clusters = sort_array(collect_set(struct("size", "cluster")), asc=False)[
        "cluster"
    ]
    members = (
        store(clusters.groupBy("node").agg(ranked_clusters.alias("own")))
        .select("*", posexplode("own").alias("place", "bucket"))
        .selectExpr(
            "node",
            "bucket",
            "slice(own, 1, place) AS earlier",
            "if(place > 0, own[0], NULL) AS home",
        )
    )
    group_sizes = members.groupBy("bucket", "home").agg(
        count("*").alias("n"), count("home").alias("n_met")
    )
    tile_plan = group_sizes.groupBy("bucket").agg(
        max_by("home", "n_met").alias("main"),
        (F.sum("n") <= block_rows).alias("whole"),
        ceil(F.max("n_met") / block_rows).alias("n_main"),
        ceil((F.sum("n") - F.max("n_met")) / block_rows).alias("n_other"),
    )
    members = members.join(store(tile_plan.where("n_other > 0")), "bucket")
    members = members.join(
        distinct.select("node", *_SCOPE, "copies", "embedding"), "node"
    )
    tiles = replicate_to_tiles(
        members, whole=col("whole"), in_main=col("home") == col("main")
    )
    return tiles.select(
        *_SCOPE, *TILE, "block", "node", "copies", "embedding", "earlier"
    )


def _rescale_embeddings(embeddings: pa.Array) -> Ragged:
    """Cast vectors to float64 and scale each by a power of two to avoid overflow and underflow when squaring."""
    vectors = Ragged.from_lists(embeddings)
    values = vectors.values.astype(np.float64)
    _, exponents = np.frexp(Ragged(np.abs(values), vectors.offsets).reduce(np.fmax))
    return Ragged(
        np.ldexp(values, -np.repeat(exponents, vectors.sizes)), vectors.offsets
    )


def _sign(hashers: Mapping[int, CrossPolytopeHasher], embeddings: pa.Array) -> pa.Array:
    """Compute the digest, buckets and sketch of each finite, nonzero vector. Other vectors get a null digest."""
    vectors = _rescale_embeddings(embeddings)
    digests = [None] * len(embeddings)
    buckets = [None] * len(embeddings)
    sketches = np.zeros((len(_SKETCH), len(embeddings)), np.uint64)
    for dimensions in set(vectors.sizes.tolist()) & hashers.keys():
        rows = np.flatnonzero(vectors.sizes == dimensions)
        matrix = vectors.values[vectors.offsets[rows, None] + np.arange(dimensions)]
        valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        if valid.any():
            sketches[:, rows[valid]] = hashers[dimensions].sketches(matrix[valid]).T
            for row, vector, bucket_ids in zip(
                rows[valid], matrix[valid], hashers[dimensions].buckets(matrix[valid])
            ):
                digests[row], buckets[row] = xxhash.xxh3_128_digest(vector), bucket_ids
    words = dict(zip(_SKETCH, sketches))
    return make_struct_array(
        digest=pa.array(digests, pa.binary()),
        buckets=pa.array(buckets, pa.list_(pa.int64())),
        **words,
    )


def _filter_candidates(
    max_distance: int, buckets: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    words = [buckets[name].to_numpy().view(np.uint64) for name in _SKETCH]

    def filter_by_hamming_distance(rows: np.ndarray, step: int) -> np.ndarray:
        return rows[
            sum(np.bitwise_count(word[rows] ^ word[rows + step]) for word in words)
            <= max_distance
        ]

    return cluster_tiles(
        buckets["node"].to_numpy(), offsets, filter_by_hamming_distance
    )


def _link_similar_vectors(
    threshold: float, tiles: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    """Return each linked vector's link count (including exact duplicates) and smallest reachable id within a tile."""
    nodes, copies, blocks = (
        tiles[name].to_numpy() for name in ("node", "copies", "block")
    )
    is_cross_block = tiles["low"].to_numpy() != tiles["high"].to_numpy()
    vectors = _rescale_embeddings(tiles["embedding"])
    prior_clusters = Ragged.from_lists(tiles["earlier"])
    norms = np.sqrt(Ragged(vectors.values**2, vectors.offsets).reduce())
    matrices = Ragged(vectors.values, vectors.offsets[offsets]).rows()
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))

    for start, end, matrix in zip(offsets.tolist(), offsets[1:].tolist(), matrices):
        tile, size = slice(start, end), end - start
        matrix = matrix.reshape(size, -1)
        adjacency = matrix @ matrix.T / (norms[tile, None] * norms[tile]) >= threshold
        adjacency.flat[:: size + 1] = False
        if is_cross_block[start]:
            adjacency &= blocks[tile, None] != blocks[tile]
        if adjacency.any():
            adjacency &= intersection_sizes(prior_clusters.between(start, end)) == 0
            n_links[tile] = adjacency @ copies[tile]
            roots[tile] = start + union_find(np.arange(size), *np.nonzero(adjacency))

    min_ids = nodes.copy()
    np.minimum.at(min_ids, roots, nodes)
    return make_record_batch(node=nodes, target=min_ids[roots], n=n_links).filter(
        n_links > 0
    )
