import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowgate.llm import jobs, token_counts
from rowgate.llm import vocabulary as vocabularies
from rowgate.llm.token_counts import TokenCountCache, count_tokens
from rowgate.llm.vocabulary import Vocabulary
from tests.llm.plain import (
    EDGE_CASE_ROWS,
    generate_text,
    load_document_texts,
    collect_sorted_tuples,
)

FRAGMENTS = [
    " ",
    "\n",
    "\v",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "~",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "Σ",
    "́",
    "7",
    "The",
]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, library_ids, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()), end_id=1)
    assert [row.tolist() for row in encoded.rows()] == [
        [*library_ids(text), 1] for text in texts
    ]


def test_word_cache_overflow_and_collisions_do_not_affect_encoding(
    vocabulary, library_ids, monkeypatch
):
    monkeypatch.setattr(vocabularies, "_MEMO_BYTES", 9000)
    monkeypatch.setattr(vocabularies, "_MEMO_SLOTS", 16)
    encode = vocabularies._encoder.__wrapped__(vocabulary)
    for text in (generate_text(seed % 3, 200) for seed in range(8)):
        assert encode(pa.array([text])).values.tolist() == library_ids(text)


def test_job_token_counts_match_reference_tokenizer(spark, sample_dir, library_ids):
    counts = {
        doc_id: (len(text.encode()), len(library_ids(text)))
        for doc_id, text in load_document_texts(sample_dir).items()
    }
    expected = sorted(
        (doc_id, n_bytes, n_tokens, n_tokens > 2048)
        for doc_id, (n_bytes, n_tokens) in counts.items()
    )
    assert (
        collect_sorted_tuples(jobs.document_token_counts(spark, sample_dir)) == expected
    )


def test_only_distinct_uncached_texts_are_encoded_and_cached(
    spark, numbered, vocabulary, tmp_path
):
    cache = TokenCountCache(str(tmp_path / "cache"))
    first_run_df = count_tokens(
        numbered(["a b", "a b", " a\n\tb ", "c"]), vocabulary, cache
    )
    assert collect_sorted_tuples(first_run_df) == [
        (0, 3, 2, False),
        (1, 3, 2, False),
        (2, 6, 2, False),
        (3, 1, 1, False),
    ]
    assert spark.read.parquet(cache.path).count() == 2

    second_run_df = count_tokens(numbered(["a  b", "d e f"]), vocabulary, cache)
    assert collect_sorted_tuples(second_run_df) == [(0, 4, 2, True), (1, 5, 3, False)]
    assert spark.read.parquet(cache.path).count() == 3


def test_duplicate_rows_are_encoded_once(
    spark, frame, vocabulary, tmp_path, monkeypatch
):
    encoded_count = spark.sparkContext.accumulator(0)
    original_text_function = token_counts.text_function

    def counting_text_function(compute, *args):
        return original_text_function(
            lambda texts: encoded_count.add(len(texts)) or compute(texts), *args
        )

    monkeypatch.setattr(token_counts, "text_function", counting_text_function)
    docs = frame(
        "doc_id long, text string",
        [(1, "a b")] * 400 + [(None, "c")] * 400 + [(2, "d e f")],
    )
    counts_df = count_tokens(
        docs, vocabulary, TokenCountCache(str(tmp_path / "cache"))
    ).select("doc_id", "n_tokens")
    assert Counter(map(tuple, counts_df.collect())) == {
        (1, 2): 400,
        (None, 1): 400,
        (2, 3): 1,
    }
    assert encoded_count.value == 3


def test_duplicate_cache_entries_do_not_duplicate_rows(
    spark, numbered, vocabulary, tmp_path
):
    cache = TokenCountCache(str(tmp_path / "cache"))
    count_tokens(numbered(["a b"]), vocabulary, cache)
    cache.append(cache.read(spark, vocabulary), vocabulary)
    assert collect_sorted_tuples(
        count_tokens(numbered(["a b"]), vocabulary, cache)
    ) == [(0, 3, 2, True)]


def test_whitespace_preserving_tokenizers_use_separate_cache_entries(
    numbered, vocabulary, tmp_path
):
    cache = TokenCountCache(str(tmp_path / "cache"))
    texts = ["naïve b", "naïve \n\n  b"]
    count_tokens(numbered(texts), vocabulary, cache)
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    reference_tokenizers = {
        "byte_bpe_50k.json": Tokenizer.from_file(
            str(tokenizer_dir / "byte_bpe_50k.json")
        ),
        "piece_bpe_32k.model": sentencepiece.SentencePieceProcessor(
            model_file=str(tokenizer_dir / "piece_bpe_32k.model")
        ),
    }
    for name, tokenizer in reference_tokenizers.items():
        counts = collect_sorted_tuples(
            count_tokens(numbered(texts), Vocabulary.load(name), cache)
        )
        assert [row[2:] for row in counts] == [
            (len(tokenizer.encode(text)), False) for text in texts
        ]


def test_counts_tokens_for_all_edge_case_rows(
    odd_docs, no_docs, vocabulary, library_ids, tmp_path
):
    cache = TokenCountCache(str(tmp_path / "cache"))
    assert count_tokens(no_docs, vocabulary, cache).count() == 0
    actual = Counter(
        row[:3] for row in count_tokens(odd_docs, vocabulary, cache).collect()
    )
    assert actual == Counter(
        (row[0], len((row[1] or "").encode()), len(library_ids(row[1])))
        for row in EDGE_CASE_ROWS
    )


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="json or .model"):
        Vocabulary.load("ranks.tiktoken")
