from collections import Counter

import pytest
from pyspark.sql.functions import col

from rowgate.llm.fingerprints import (
    ScaledSketcher,
    as_text,
    containment,
    merge,
    estimate_jaccard,
)
from tests.llm.plain import (
    EDGE_CASE_ROWS,
    generate_words,
    generate_text,
    build_shingles,
    collect_sorted_tuples,
)

SKETCHER = ScaledSketcher()


@pytest.fixture
def sketched(frame):
    def sketch_pairs(pairs):
        texts_df = frame("left string, right string", pairs)
        return texts_df.select(
            SKETCHER.sketch("left").alias("left"),
            SKETCHER.sketch("right").alias("right"),
        )

    return sketch_pairs


def test_sketch_contains_all_shingle_hashes_below_threshold(frame):
    text = f"{generate_text(1, 4000)} {generate_text(1, 100).upper()}"
    full_sketch = ScaledSketcher(scale=1).sketch("text")
    row = (
        frame("text string", [text])
        .select(full_sketch, SKETCHER.sketch("text"), SKETCHER.coarsen(full_sketch))
        .first()
    )
    assert len(row[0]) == len(build_shingles(text, 5))
    assert row[1] == row[2] == sorted(value for value in row[0] if value < 2**60)
    assert len(row[1]) == pytest.approx(len(row[0]) / 8, rel=0.15)


def test_containment_detects_excerpt_of_long_document(sketched):
    document = generate_words(1, 60_000)
    queries = [
        document[500:1100],
        document[:600] + generate_words(2, 600),
        generate_words(3, 600),
        document[:30_000],
        [],
    ]
    pairs_df = sketched([(" ".join(query), " ".join(document)) for query in queries])
    left, right = col("left"), col("right")
    containment_scores, jaccard_scores = zip(
        *pairs_df.select(
            containment(left, right), estimate_jaccard(left, right)
        ).collect()
    )
    assert containment_scores == (1, pytest.approx(0.5, abs=0.1), 0, 1, None)
    assert jaccard_scores == pytest.approx([0.01, 0.01, 0, 0.5, 0], abs=0.02)


def test_merged_sketches_of_overlapping_halves_match_full_text_sketch(sketched):
    words = generate_words(1, 1000)
    pairs_df = sketched(
        [(" ".join(words[:504]), " ".join(words[500:])), (" ".join(words), None)]
    )
    halves_row, full_text_row = pairs_df.select(
        merge(col("left"), col("right")), as_text(col("left"))
    ).collect()
    assert (
        halves_row[0]
        == full_text_row[0]
        == [int(value, 16) for value in full_text_row[1].split(",")]
    )


def test_corpus_containment_spans_multiple_documents(numbered):
    corpus_df = numbered(
        [generate_text(1, 800), generate_text(2, 800), generate_text(2, 800), None]
    )
    docs_df = numbered(
        [
            f"{generate_text(1, 800)} {generate_text(2, 800)}",
            generate_text(3, 800),
            None,
        ]
    )
    actual = collect_sorted_tuples(SKETCHER.containment_in_corpus(docs_df, corpus_df))
    assert actual == [(0, pytest.approx(1, abs=0.02)), (1, 0), (2, None)]


def test_fingerprints_every_edge_case_row(odd_docs, no_docs):
    rows = SKETCHER.fingerprint(odd_docs).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    sketches = dict(rows)
    assert sketches[1] == sketches[2] == sketches[3] == [] != sketches[4] == sketches[5]
    assert len(sketches[6]) == pytest.approx(120_000 / 8, rel=0.05)
    assert (
        SKETCHER.fingerprint(no_docs).count()
        == SKETCHER.containment_in_corpus(no_docs, no_docs).count()
        == 0
    )
