import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowgate.llm import jobs, tasks
from rowgate.llm.packing import BestFitPacker, pack_documents, pack_pieces
from tests.llm.plain import (
    EDGE_CASE_ROWS,
    compute_best_fit_remaining_capacity,
    get_validated_sequence_lengths,
    load_document_texts,
    collect_sorted_tuples,
)


def expected_pieces(doc_id, token_ids, capacity):
    chunks = [
        np.array(token_ids[start : start + capacity], "<u4")
        for start in range(0, len(token_ids), capacity)
    ]
    return [
        (doc_id, index, index * capacity, len(chunk), chunk.tobytes())
        for index, chunk in enumerate(chunks)
    ]


@settings(deadline=None, database=None)
@given(st.integers(1, 70), st.data())
def test_segment_tree_finds_best_fit_bin(capacity, data):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=60))
    packer = BestFitPacker(capacity)
    used_capacity = Counter()
    for length in lengths:
        bin_id, offset = packer.place(length)
        assert offset == used_capacity[bin_id]
        used_capacity[bin_id] += length
    assert sorted(capacity - used for used in used_capacity.values()) == sorted(
        compute_best_fit_remaining_capacity(lengths, capacity)
    )


@pytest.mark.parametrize("length", [0, 9])
def test_rejects_empty_or_oversized_item(length):
    with pytest.raises(ValueError):
        BestFitPacker(8).place(length)


def test_job_matches_best_fit_decreasing_reference(spark, sample_dir, library_ids):
    rows = jobs.packed_sequences(spark, sample_dir).collect()
    texts = sorted(load_document_texts(sample_dir).items())
    pieces = [
        piece
        for doc_id, text in texts
        for piece in expected_pieces(doc_id, [*library_ids(text), 1], 4096)
    ]
    assert sorted(row[:5] for row in rows) == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    ]
    remaining_capacities = compute_best_fit_remaining_capacity(
        sorted((row.length for row in rows), reverse=True), 4096
    )
    assert sorted(
        4096 - length for length in get_validated_sequence_lengths(rows, 4096)
    ) == sorted(remaining_capacities)


def test_batching_adds_at_most_one_sequence_per_batch_and_preserves_other_columns(
    frame,
):
    rng = random.Random(1)
    pieces = [
        (min(128, 1 + int(rng.expovariate(1 / 30))), index % 3, "old")
        for index in range(5000)
    ]
    packed_df = pack_pieces(
        frame("length int, lot int, offset string", pieces), capacity=128, lot_size=1000
    )
    assert packed_df.columns == ["length", "lot", "sequence_id", "offset"]
    rows = packed_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(piece[:2] for piece in pieces)
    assert (
        len(get_validated_sequence_lengths(rows, 128))
        <= sum(piece[0] for piece in pieces) / 128 + 5
    )


def test_batches_in_same_task_are_packed_independently(frame, monkeypatch):
    pieces_df = frame(
        "part int, length int", [(index, 1 + index * 37 % 100) for index in range(3000)]
    )
    separate_tasks_df = pack_pieces(pieces_df, capacity=128, lot_size=450)
    monkeypatch.setattr(tasks, "MAX_TASKS", 2)
    shared_tasks_df = pack_pieces(pieces_df, capacity=128, lot_size=450)
    assert (
        separate_tasks_df.rdd.getNumPartitions(),
        shared_tasks_df.rdd.getNumPartitions(),
    ) == (7, 2)
    assert collect_sorted_tuples(shared_tasks_df) == collect_sorted_tuples(
        separate_tasks_df
    )


def test_splits_only_documents_exceeding_capacity(numbered, vocabulary):
    rows = pack_documents(
        numbered(["a " * 7, "a " * 8]), vocabulary, capacity=8, end_id=1
    ).collect()
    assert sorted(row[:4] for row in rows) == [(0, 0, 0, 8), (1, 0, 0, 8), (1, 1, 8, 1)]


def test_packs_edge_case_rows_without_losing_tokens(
    odd_docs, no_docs, vocabulary, library_ids
):
    rows = pack_documents(odd_docs, vocabulary, capacity=512, end_id=1).collect()
    pieces = [
        piece
        for row in EDGE_CASE_ROWS
        for piece in expected_pieces(row[0], [*library_ids(row[1]), 1], 512)
    ]
    assert Counter((*row[:4], bytes(row.ids)) for row in rows) == Counter(pieces)
    assert get_validated_sequence_lengths(rows, 512)
    assert pack_documents(no_docs, vocabulary, capacity=512, end_id=1).count() == 0
