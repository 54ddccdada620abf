import math
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from rowgate.llm import embedding_duplicates, jobs
from rowgate.llm.cross_polytope import (
    CrossPolytopeHasher,
    hadamard_transform,
    max_sketch_distance,
)
from rowgate.llm.embedding_duplicates import find_embedding_duplicates
from tests.llm.plain import expected_embedding_duplicate_rows, collect_sorted_tuples

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def test_fast_transform_matches_hadamard_matrix():
    assert (
        hadamard_transform(np.eye(16))
        == reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 4)
    ).all()


@pytest.mark.parametrize(
    ("dimensions", "n_rows"), [(3, 100), (64, 10**4), (64, 10**9), (300, 10**6)]
)
def test_recall_at_threshold_holds_across_table_sizes(dimensions, n_rows):
    hasher = CrossPolytopeHasher.design(
        dimensions, n_rows, 0.93, miss=1e-4, n_probes=4, seed=0
    )
    planes = np.linalg.qr(
        np.random.default_rng(1).standard_normal((2000, dimensions, 2))
    ).Q
    query, near, far = (
        hasher.buckets(planes @ [cosine, math.sqrt(1 - cosine**2)])
        for cosine in (1, 0.93, 0)
    )
    assert (query[:, :, None] == near[:, None, :]).any(axis=(1, 2)).mean() >= 0.998
    assert (query[:, :, None] == far[:, None, :]).any(axis=(1, 2)).mean() < 0.02


@pytest.mark.parametrize("dimensions", [2, 3, 64, 300])
@pytest.mark.parametrize("threshold", [0.8, 0.93, 0.999])
def test_sketch_filter_keeps_pairs_at_threshold_and_drops_unrelated_pairs(
    dimensions, threshold
):
    hasher = CrossPolytopeHasher.design(
        dimensions, 100, threshold, miss=1e-4, n_probes=4, seed=0
    )
    planes = np.linalg.qr(
        np.random.default_rng(1).standard_normal((5000, dimensions, 2))
    ).Q
    query, near, far = (
        hasher.sketches(planes @ [cosine, math.sqrt(1 - cosine**2)])
        for cosine in (1, threshold, 0)
    )
    max_distance = max_sketch_distance(threshold, 1e-6)
    assert np.bitwise_count(query ^ near).sum(axis=1).max() <= max_distance
    assert (np.bitwise_count(query ^ far).sum(axis=1) <= max_distance).mean() < 0.02


def test_shuffles_vectors_only_to_clusters_with_uncompared_pairs(frame, monkeypatch):
    rng = np.random.default_rng(3)
    shuffled_row_counts = []
    original_tiles = embedding_duplicates._tiles

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        shuffled_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(embedding_duplicates, "_tiles", tiles_spy)
    centres = np.repeat(rng.standard_normal((1001, 64)), [200] + [1] * 1000, axis=0)
    vectors = centres + 0.02 * rng.standard_normal(centres.shape)
    ids = list(range(len(vectors)))
    labels = [0] * len(vectors)
    embeddings_df = frame(EMBEDDING_SCHEMA, list(zip(ids, vectors.tolist(), labels)))
    result_df = find_embedding_duplicates(embeddings_df, threshold=0.93, block_rows=64)
    assert collect_sorted_tuples(result_df) == expected_embedding_duplicate_rows(
        ids, vectors, labels, 0.93
    )
    # The near-duplicates span four blocks, so without pruning each of their 20 buckets would shuffle 800 rows.
    assert shuffled_row_counts[0] < 1600


def test_job_matches_all_pairs_reference(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    expected = expected_embedding_duplicate_rows(
        table["vec_id"], np.array(table["embedding"]), table["label"], 0.93
    )
    assert collect_sorted_tuples(jobs.embedding_groups(spark, sample_dir)) == expected


@pytest.mark.parametrize("block_rows", [512, 20])
def test_counts_edges_once_across_buckets_tiles_and_exact_duplicates(frame, block_rows):
    rng = np.random.default_rng(2)
    centres = np.repeat(rng.standard_normal((41, 64)), [300] + [10] * 40, axis=0)
    vectors = (
        centres
        + rng.standard_normal(centres.shape)
        * np.repeat([0.05, 0.28], [300, 400])[:, None]
    )
    vectors = np.vstack([vectors, vectors[::9], 2 * vectors[::50]])
    ids = rng.permutation(len(vectors)).tolist()
    labels = rng.integers(0, 2, len(vectors)).tolist()
    embeddings_df = frame(EMBEDDING_SCHEMA, list(zip(ids, vectors.tolist(), labels)))
    result_df = find_embedding_duplicates(
        embeddings_df, threshold=0.93, within="label", block_rows=block_rows
    )
    assert collect_sorted_tuples(result_df) == expected_embedding_duplicate_rows(
        ids, vectors, labels, 0.93
    )


def test_invalid_and_incomparable_vectors_have_no_matches(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(100 + index, vector, 1) for index, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [3.0, 4.0], 1),
        (1, [3.0, 4.0], 1),
        (2, [3e300, 4e300], 1),
        (3, [0.0, 2.0**-1070], 1),
    ]
    rows += [
        (4, [3.0, 4.0], None),
        (5, [3.0, 4.0], None),
        (6, [3.0, 4.0, 0.0], 1),
        (None, [3.0, 4.0], 1),
    ]
    embeddings_df = frame(EMBEDDING_SCHEMA, rows).withColumns(
        {name: lit("mine") for name in ("node", "scope", "count", "kept")}
    )
    actual = collect_sorted_tuples(
        find_embedding_duplicates(embeddings_df, threshold=0.79, within="label")
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (4, 5, 6, *range(100, 112))]
    assert actual == [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), *singletons]


def test_similarity_threshold_is_inclusive(frame):
    embeddings_df = frame(
        EMBEDDING_SCHEMA, [(1, [3.0, 4.0], 1), (2, [0.0, 1.0], 2), (3, [1.0, 0.0], 3)]
    )
    result_df = find_embedding_duplicates(embeddings_df, threshold=0.8)
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_empty_input_returns_no_groups(frame):
    assert (
        find_embedding_duplicates(
            frame(EMBEDDING_SCHEMA, []), threshold=0.9, within="label"
        ).count()
        == 0
    )
