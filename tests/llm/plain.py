"""Synthetic test data and slow, simple reference implementations of the corpus operators."""

from __future__ import annotations

import itertools
import random
import re
import string
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMN_NAMES = """
    row node count n rank digest size target taken score label kept component_id start length offset
    sequence_id ids n_tokens cut excerpts removed_words name block slot draw sketch col a.b
""".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioubdgklmnprstéñ", k=rng.randint(2, 10)))
        for _ in range(count)
    ]


def generate_text(seed: int, count: int) -> str:
    return " ".join(generate_words(seed, count))


# Synthetic rows covering nulls in every column, blank and very long texts, and duplicate texts, rows and IDs.
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\n\v\f\r ", "en", "a", 7),
    (4, generate_text(4, 80), "en", None, None),
    (5, generate_text(4, 80), None, "b", 1),
    (6, generate_text(6, 120_000), "en", "b", 1),
    (7, "x" * 70_000, "en", "", 1),
    (8, generate_text(8, 70), "en", "a", 1),
    (8, generate_text(8, 70), "en", "a", 1),
    (9, generate_text(90, 60), "en", "a", 1),
    (9, generate_text(91, 60), "en", "a", 1),
    (None, generate_text(10, 60), "en", "a", 1),
    (
        -(2**63),
        "Ça\N{NO-BREAK SPACE}va 漢字 🙂 <|endoftext|> \x00 e\N{COMBINING ACUTE ACCENT} ~ İ",
        "fr",
        "é",
        1,
    ),
    (2**63 - 1, "one", "en", "a", 3),
]
EDGE_CASE_IDS = sorted({row[0] for row in EDGE_CASE_ROWS} - {None})


def load_document_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def build_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall((text or "").translate(_ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_connected_components(ids, edges) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def expected_near_duplicate_rows(
    texts: dict[int, str | None], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingles = {
        doc_id: build_shingles(text, shingle_size) for doc_id, text in texts.items()
    }

    def is_near_duplicate(left: set, right: set) -> bool:
        n_shared = len(left & right)
        return n_shared > 0 and 100 * n_shared >= threshold_percent * (
            len(left) + len(right) - n_shared
        )

    roots = find_connected_components(
        shingles,
        (
            pair
            for pair in itertools.combinations(shingles, 2)
            if is_near_duplicate(*map(shingles.get, pair))
        ),
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def expected_embedding_duplicate_rows(
    ids, vectors: np.ndarray, labels, threshold: float
) -> list[tuple]:
    ids, labels, norms = (
        np.array(ids),
        np.array(labels),
        np.linalg.norm(vectors, axis=1),
    )
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= threshold) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    roots = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (vec_id, int(degree), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1))
    )


def find_repeated_spans(
    texts: dict[int, str | None], min_words: int = 50
) -> dict[int, list[tuple[int, int]]]:
    """Return each document's (start, length) character spans covered by word windows also found under a lower ID."""
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        matches = list(WORD_PATTERN.finditer(texts[doc_id] or ""))
        words = [match[0] for match in matches]
        window_hashes = [
            hash(tuple(words[start : start + min_words]))
            for start in range(len(words) - min_words + 1)
        ]
        covered = [False] * len(words)
        for start, window_hash in enumerate(window_hashes):
            if window_hash in seen:
                covered[start : start + min_words] = [True] * min_words
        runs = [
            list(run)
            for repeated, run in itertools.groupby(
                range(len(words)), covered.__getitem__
            )
            if repeated
        ]
        spans[doc_id] = [
            (matches[run[0]].start(), matches[run[-1]].end() - matches[run[0]].start())
            for run in runs
        ]
        seen.update(window_hashes)
    return spans


def compute_best_fit_remaining_capacity(lengths, capacity: int) -> list[int]:
    """Return each bin's remaining capacity after best-fit packing in input order."""
    remaining: list[int] = []
    for length in lengths:
        if not any(space >= length for space in remaining):
            remaining.append(capacity)
        remaining[
            remaining.index(min(space for space in remaining if space >= length))
        ] -= length
    return remaining


def get_validated_sequence_lengths(pieces, capacity: int) -> list[int]:
    """Assert that no packed sequence has a gap, overlap or overflow, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert all(length <= capacity for length in sequence_lengths.values())
    return list(sequence_lengths.values())


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))
