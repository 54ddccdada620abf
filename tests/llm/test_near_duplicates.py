import random

import numpy as np
import pytest

from rowgate.llm import frames, jobs, near_duplicates
from rowgate.llm.arrays import matrix_to_ragged, random_uint64
from rowgate.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from rowgate.llm.odd_sketches import OddSketcher, sketch_distance
from tests.llm.plain import (
    EDGE_CASE_IDS,
    generate_words,
    expected_near_duplicate_rows,
    generate_text,
    load_document_texts,
    collect_sorted_tuples,
)


def edited(words: list[str], seed: int, n_edits: int) -> str:
    edited_words = list(words)
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        edited_words[index] = f"edit{seed}x{index}"
    return " ".join(edited_words)


@pytest.mark.parametrize(("n_own", "similarity"), [(5, 0.95), (15, 0.85), (50, 0.5)])
def test_odd_sketches_estimate_similarity_and_filter_candidates(n_own, similarity):
    sketcher = OddSketcher(0.85)
    unions = random_uint64(7, 2000 * 200).reshape(2000, 200)
    left, right = (
        sketcher.sample(matrix_to_ragged(subset))
        for subset in (unions[:, n_own:], unions[:, :-n_own])
    )
    distances = sketch_distance(sketcher.fold(left), sketcher.fold(right))
    estimates = sketcher.similarity(distances)
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert estimates.std() < 1.7 * np.sqrt(
        similarity * (1 - similarity) / sketcher.n_samples
    )
    is_candidate = (sketcher.bands(left) == sketcher.bands(right)).any(axis=1) & (
        distances <= sketcher.max_distance
    )
    assert is_candidate.mean() == pytest.approx(float(similarity >= 0.85), abs=0.001)


def test_job_matches_all_pairs_reference(spark, sample_dir):
    expected = expected_near_duplicate_rows(load_document_texts(sample_dir), 3, 85)
    assert not all(is_kept for *_, is_kept in expected)
    assert (
        collect_sorted_tuples(jobs.near_duplicate_groups(spark, sample_dir)) == expected
    )


@pytest.mark.parametrize(("block_shingles", "max_keys"), [(250_000, 10**6), (1200, 0)])
def test_groups_near_threshold_match_reference(
    numbered, monkeypatch, block_shingles, max_keys
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", max_keys)
    base_words = generate_words(1, 150)
    chain_words = generate_words(2, 500)
    template = generate_text(3, 100)
    texts = [edited(base_words, seed, 1 + seed % 4) for seed in range(120)]
    texts += [edited(generate_words(4, 150), seed, 3) for seed in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 7)]
    texts += [
        f"{template} {generate_text(100 + seed, 6 + seed % 12)}" for seed in range(80)
    ]
    random.Random(0).shuffle(texts)
    result_df = find_near_duplicates(
        numbered(texts), shingle_words=3, threshold=0.85, block_shingles=block_shingles
    )
    assert collect_sorted_tuples(result_df) == expected_near_duplicate_rows(
        dict(enumerate(texts)), 3, 85
    )


def test_text_replication_is_bounded_for_large_near_duplicate_group(
    numbered, monkeypatch
):
    shuffled_row_counts = []

    def join_by_key_spy(texts_df, clusters_df, join_key):
        shuffled_row_counts.append(clusters_df.count())
        return frames.join_by_key(texts_df, clusters_df, join_key)

    monkeypatch.setattr(near_duplicates, "join_by_key", join_by_key_spy)
    base_words = generate_words(1, 200)
    texts = [edited(base_words, seed, 1) for seed in range(2000)] + [
        " ".join(base_words)
    ] * 1000
    result_df = find_near_duplicates(numbered(texts), block_shingles=20_000)
    assert collect_sorted_tuples(result_df.groupBy("component_id").count()) == [
        (0, 3000)
    ]
    assert shuffled_row_counts[0] <= 2 * 2001 and sum(shuffled_row_counts) < 4 * 2001


def test_handles_exact_threshold_letter_case_and_short_texts(numbered):
    words = generate_words(5, 24)
    texts = [
        " ".join(words),
        " ".join(words[:20]),
        "Two WORDS",
        "two\twords\n",
        "words two",
        "É",
        "é",
        "a a a a a a a",
    ]
    assert [
        (n_shingles, root)
        for _, n_shingles, root, _ in collect_sorted_tuples(
            find_near_duplicates(numbered(texts))
        )
    ] == [
        (20, 0),
        (16, 0),
        (1, 2),
        (1, 2),
        (1, 4),
        (1, 5),
        (1, 6),
        (1, 7),
    ]


def test_deduplicates_edge_case_rows_and_preserves_columns(odd_docs):
    actual = collect_sorted_tuples(find_near_duplicates(odd_docs))
    assert [(doc_id, root) for doc_id, _, root, _ in actual] == [
        (doc_id, 4 if doc_id == 5 else doc_id) for doc_id in EDGE_CASE_IDS
    ]
    assert {doc_id: n_shingles for doc_id, n_shingles, _, _ in actual}.items() >= {
        1: 0,
        2: 0,
        3: 0,
        6: 119_996,
        7: 1,
    }.items()

    deduplicated_rows = drop_near_duplicates(odd_docs).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == [
        doc_id for doc_id in EDGE_CASE_IDS if doc_id != 5
    ]
    assert set(deduplicated_rows) <= set(odd_docs.collect())


def test_empty_input_returns_no_groups(no_docs):
    assert find_near_duplicates(no_docs).count() == 0
