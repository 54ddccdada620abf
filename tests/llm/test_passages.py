import random

import pyarrow as pa
import pytest

from rowgate.llm import frames, jobs
from rowgate.llm.chunking import GEAR_TABLE, split_into_chunks, gear_hashes
from rowgate.llm.passages import drop_repeated_passages, find_repeated_passages
from rowgate.llm.words import WordSpans
from rowgate.session import session_settings
from tests.llm.plain import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_IDS,
    WORD_PATTERN,
    generate_words,
    generate_text,
    find_repeated_spans,
    load_document_texts,
    collect_sorted_tuples,
)


def assert_matches_reference_spans(result_df, texts, min_words=50):
    rows = result_df.collect()
    expected = find_repeated_spans(texts, min_words)
    assert {row.doc_id: row.removed_spans for row in rows} == expected
    for row in rows:
        remaining = texts[row.doc_id]
        for start, length in reversed(row.removed_spans):
            remaining = remaining[:start] + remaining[start + length :]
        assert WORD_PATTERN.findall(row.text) == WORD_PATTERN.findall(remaining)
        assert row.removed_words == len(WORD_PATTERN.findall(texts[row.doc_id])) - len(
            WORD_PATTERN.findall(remaining)
        )
        assert row.removed_words or row.text == texts[row.doc_id]


def test_gear_hash_matches_bytewise_rolling_hash():
    texts = [generate_text(1, 30), "", "a b", generate_text(2, 30)]
    expected = []
    for text in texts:
        rolling_hash = 0
        for byte, next_byte in zip(text.encode(), text.encode()[1:] + b" "):
            rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**32
            expected += [rolling_hash] * (next_byte == ord(" "))
    assert gear_hashes(WordSpans.of(pa.array(texts))).values.tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    words = generate_words(1, 2000)
    chunks = split_into_chunks(
        WordSpans.of(
            pa.array([" ".join(words), " ".join([*words[:9], "new", *words[9:]])])
        )
    )
    assert chunks.length.sum() == 4001 and 6 < chunks.length.mean() < 8
    assert (
        0
        < len(
            set(chunks.digest[chunks.text == 1]) - set(chunks.digest[chunks.text == 0])
        )
        <= 4
    )


def test_job_matches_sliding_window_reference(spark, sample_dir):
    assert_matches_reference_spans(
        jobs.texts_without_repeats(spark, sample_dir), load_document_texts(sample_dir)
    )


def test_removes_repeated_passages_of_at_least_fifty_words_at_any_offset(numbered):
    texts = []
    for case in range(600):
        passage = generate_text(case, 49 + case % 3)
        texts += [
            f"{generate_text(1000 + case, case % 17)} {passage} {generate_text(2000 + case, case % 5)}"
        ]
        texts += [
            f"{generate_text(3000 + case, case % 7)}\n{passage} {generate_text(4000 + case, case % 11)}"
        ]
    assert_matches_reference_spans(
        find_repeated_passages(numbered(texts)), dict(enumerate(texts))
    )


def test_finds_frequent_passage_with_broadcast_joins_disabled(
    spark, numbered, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 0)
    texts = [
        f"{generate_text(seed, 20)} {generate_text(9000 + seed * (seed % 3), 60)} {generate_text(1000 + seed, 5)}"
        for seed in range(900)
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_reference_spans(
            find_repeated_passages(numbered(texts)), dict(enumerate(texts))
        )


def test_keeps_first_occurrence_and_preserves_remaining_line_breaks(frame):
    passage = generate_text(1, 60)
    other_passage = generate_text(2, 55)
    texts = [
        f"{passage}\nfirst\n{passage} {other_passage}",
        f"ünï {passage}\nnext line",
        f"top\n\n{passage.replace(' ', '\n', 9)} and {other_passage} ",
        passage,
        f"{' '.join(passage.split()[:49])} short",
    ]
    docs_df = frame(
        DOCUMENT_SCHEMA,
        [(doc_id, text, "en", "a", -1) for doc_id, text in enumerate(texts)],
    )
    assert [
        (doc_id, text, n_chars)
        for doc_id, text, _, _, n_chars in collect_sorted_tuples(
            drop_repeated_passages(docs_df)
        )
    ] == [
        (0, texts[0], -1),
        (1, "ünï\nnext line", 13),
        (2, "top\n\nand", 8),
        (4, texts[4], -1),
    ]


def test_keeps_one_occurrence_of_widely_shared_passage(numbered):
    texts = [
        f"{generate_text(100 + doc_id, 9)} {generate_text(1, 70)} {generate_text(5000 + doc_id, 9)}"
        for doc_id in range(1000)
    ]
    assert_matches_reference_spans(
        find_repeated_passages(numbered(texts)), dict(enumerate(texts))
    )


@pytest.mark.parametrize("min_words", [12, 50])
def test_handles_mixed_fragments_repetition_short_words_and_irregular_whitespace(
    numbered, min_words
):
    rng = random.Random(1)
    fragments = [generate_words(seed, rng.randint(5, 45)) for seed in range(8)]
    fragments += [
        ["ha"] * 40,
        ["tick", "tock"] * 15,
        rng.choices("abc", k=60),
        *([word] for word in "xyz"),
    ]
    word_lists = (
        sum(rng.choices(fragments, k=1 + doc_id // 100), []) for doc_id in range(700)
    )
    texts = [
        "".join(word + rng.choice([" ", " ", "\n", " \t "]) for word in words)
        for words in word_lists
    ]
    result_df = find_repeated_passages(numbered(texts), min_words=min_words)
    assert_matches_reference_spans(result_df, dict(enumerate(texts)), min_words)


def test_edge_case_rows_without_repeated_passages_are_unchanged(odd_docs):
    actual = collect_sorted_tuples(find_repeated_passages(odd_docs))
    assert [(doc_id, n_removed) for doc_id, _, n_removed, _ in actual] == [
        (doc_id, 80 if doc_id == 5 else 0) for doc_id in EDGE_CASE_IDS
    ]
    assert [text for doc_id, text, _, _ in actual if doc_id in (1, 2, 5)] == [
        None,
        "",
        "",
    ]

    deduplicated_df = drop_repeated_passages(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        doc_id for doc_id in EDGE_CASE_IDS if doc_id != 5
    ]
    assert set(deduplicated_df.collect()) <= set(odd_docs.collect())


def test_empty_input_returns_no_passages(no_docs):
    assert find_repeated_passages(no_docs).count() == 0
