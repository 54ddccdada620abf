"""Passage-level deduplication across documents.

Texts are split into content-defined chunks, which are deduplicated by digest: the first document containing a chunk
is its *owner*. Chunks that a document shares with the same owner at the same relative offset (``shift``) define an
alignment. Comparing the aligned texts word by word finds the exact passage boundaries and rejects false positives.

This finds every later copy of a passage that owns enough chunks. The few runs of words that own almost none, such
as concatenated fragments of earlier texts or a single repeated word, are deduplicated by their n-gram digests.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    min_by,
    struct,
    when,
)

from rowgate.llm.arrays import GOLDEN_RATIO_64, Ragged, mix
from rowgate.llm.chunking import HORIZON, split_into_chunks, chunk_context_ranges
from rowgate.llm.frames import (
    Store,
    wrap_rows_in_struct,
    filter_by_keys,
    select_id_and_text,
    deduplicate_by_id,
    materialize_result,
    scratch_tables,
)
from rowgate.llm.tasks import (
    make_record_batch,
    map_texts,
    make_struct_array,
    text_function,
)
from rowgate.llm.words import WordSpans

# A single minimum-length chunk can match by chance, so require the length of two at the same shift.
_MIN_ALIGNED_WORDS = 2 * (HORIZON + 1)

_CODE_BYTES = 4
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))


def find_repeated_passages(docs: DataFrame, *, min_words: int = 50) -> DataFrame:
    """Remove every run of ``min_words`` or more words that also occurs in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text``, ``removed_words``, and ``removed_spans``: the zero-based ``start``
    and ``length`` of each passage, in code points of the original text. Words are split on ASCII whitespace and
    compared exactly. The first occurrence of a passage is kept, as are repeats within a single document.

    Texts are searched in full regardless of length. Null and empty texts are unchanged, and a fully duplicated text
    becomes empty. Rows with a null id are dropped, and the rest are deduplicated by id. Other columns are ignored,
    and empty input returns no rows.
    """
    return _remove_passages(docs, min_words).selectExpr(
        "doc_id",
        "coalesce(cut.text, row.text) AS text",
        "cut.removed_words",
        "cut.removed_spans",
    )


def drop_repeated_passages(docs: DataFrame, *, min_words: int = 50) -> DataFrame:
    """Return ``docs`` with the texts from :func:`find_repeated_passages`, dropping documents that become empty.

    If an ``n_chars`` column exists, it is recomputed for modified texts. All other columns are unchanged.
    """
    updated_row = col("row").withField("text", col("cut.text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("cut.text").cast(docs.schema["n_chars"].dataType)
        )
    # Filtering on the new text would make Spark evaluate the UDF a second time.
    output_rows = when(isnull("cut.text"), array("row")).when(
        col("cut.text") != "", array(updated_row)
    )
    return _remove_passages(docs, min_words).select(inline(output_rows))


def _remove_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Return each document as ``row`` and its removal result as ``cut``. ``cut.text`` is null if nothing was removed."""
    if min_words < 1:
        raise ValueError("min_words must be positive")
    docs = deduplicate_by_id(docs)
    with scratch_tables(docs.sparkSession, "passages") as store:
        runs = _find_repeated_runs(select_id_and_text(docs), min_words, store).groupBy(
            "doc_id"
        )
        runs = materialize_result(
            runs.agg(collect_list(struct("start", "length")).alias("runs")), "passages"
        )

    result_schema = "text string, removed_words long, removed_spans array<struct<start: long, length: long>>"
    affected_text = when(isnotnull("runs"), col("row.text").cast("string"))
    rows = wrap_rows_in_struct(docs).join(runs.hint("shuffle_hash"), "doc_id", "left")
    return rows.select(
        "doc_id",
        "row",
        text_function(_remove_runs, result_schema)(affected_text, "runs").alias("cut"),
    )


def _find_repeated_runs(texts: DataFrame, min_words: int, store: Store) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``length`` of word runs also found in an earlier document. Runs may overlap."""
    repeats = store(_find_repeated_chunks(texts, store))
    excerpts = _fetch_excerpts(store(_align_repeats(repeats, min_words)), texts, store)
    matches = (
        repeats.groupBy("doc_id")
        .agg(collect_list("start").alias("repeats"))
        .join(excerpts, "doc_id", "left")
    )
    texts_with_matches = texts.join(matches.hint("shuffle_hash"), "doc_id", "left")
    schema = "doc_id long, start long, length long, digest long"
    candidates = store(
        map_texts(texts_with_matches, partial(_find_candidate_runs, min_words), schema)
    )

    ngrams = candidates.where("digest IS NOT NULL")
    id_bounds = ngrams.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates = ngrams.join(
        store(id_bounds.where("first < last")).hint("shuffle_hash"), "digest"
    ).where("doc_id > first")
    return (
        candidates.where("digest IS NULL")
        .drop("digest")
        .union(duplicates.select("doc_id", "start", "length"))
    )


def _find_repeated_chunks(texts: DataFrame, store: Store) -> DataFrame:
    """Return chunks whose ``owner`` is an earlier document, where they occur at word offset ``start + shift``."""
    chunks = store(
        map_texts(
            texts,
            _chunk_batch,
            "digest long, doc_id long, start long, length long, is_first boolean",
        )
    )
    owners = (
        chunks.where("is_first")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("owner"),
            min_by("start", "doc_id").alias("there"),
            count("*").alias("n"),
        )
    )
    shared_chunks = chunks.join(
        store(owners.where("n > 1").drop("n")).hint("shuffle_hash"), "digest"
    )
    return shared_chunks.where("doc_id > owner").selectExpr(
        "doc_id", "start", "length", "owner", "there - start AS shift"
    )


def _align_repeats(repeats: DataFrame, min_words: int) -> DataFrame:
    """Return the word ranges ``low .. high`` of each document that may match an owner's text."""
    return (
        repeats.groupBy("doc_id", "owner", "shift")
        .agg(
            F.min("start").alias("low"),
            expr("max(start + length)").alias("high"),
            F.sum("length").alias("n"),
        )
        .where(col("n") >= _MIN_ALIGNED_WORDS)
        .withColumns(
            {
                "low": expr(f"greatest(low - {min_words}, -shift, 0)"),
                "high": col("high") + min_words,
            }
        )
        .drop("n")
    )


def _fetch_excerpts(alignments: DataFrame, texts: DataFrame, store: Store) -> DataFrame:
    """Collect each document's aligned owner excerpts as word codes, with their start offsets in the document."""
    encode_udf = text_function(
        lambda batch: _word_codes(WordSpans.of(batch).hashes()).to_binary(), "binary"
    )
    owners = filter_by_keys(texts, alignments.selectExpr("owner AS doc_id"))
    codes = store(
        owners.select(col("doc_id").alias("owner"), encode_udf("text").alias("codes"))
    )
    excerpt = expr(
        f"substring(codes, (low + shift) * {_CODE_BYTES} + 1, (high - low) * {_CODE_BYTES})"
    )
    aligned = alignments.join(codes, "owner").select(
        "doc_id", struct("low", excerpt.alias("codes")).alias("excerpt")
    )
    return aligned.groupBy("doc_id").agg(collect_list("excerpt").alias("excerpts"))


def _chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    chunks = split_into_chunks(WordSpans.of(batch["text"]))
    return make_record_batch(
        digest=chunks.digest,
        doc_id=batch["doc_id"].take(chunks.text),
        start=chunks.start,
        length=chunks.length,
        is_first=chunks.is_first_in_text(),
    ).filter(chunks.length > HORIZON)


def _word_codes(hashes: Ragged) -> Ragged:
    return Ragged(hashes.values.astype(np.uint32), hashes.offsets)


def _find_candidate_runs(min_words: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return runs that match an owner's text (null digest) and fallback n-grams (non-null digest).

    Fallback n-grams are unmatched windows of ``min_words`` words with too few words in owned chunks to be aligned.
    """
    words = WordSpans.of(batch["text"])
    hashes = words.hashes()
    matches = _find_matching_runs(_word_codes(hashes), batch["excerpts"], min_words)
    is_matched = (
        _coverage(matches[:, 0], matches[:, 1] - min_words + 1, len(hashes.values)) > 0
    )
    in_bounds = (
        _coverage(
            words.offsets[:-1], words.offsets[1:] - min_words + 1, len(hashes.values)
        )
        > 0
    )
    needs_fallback = (
        _count_owned_words(words, batch["repeats"], min_words) < _MIN_ALIGNED_WORDS
    )
    ngram_starts = np.flatnonzero(in_bounds & needs_fallback & ~is_matched)

    digests = np.zeros(len(ngram_starts), np.uint64)
    for offset in range(min_words):
        digests = digests * GOLDEN_RATIO_64 + hashes.values[ngram_starts + offset]
    starts = np.append(matches[:, 0], ngram_starts)
    row_idx = np.searchsorted(words.offsets, starts, side="right") - 1
    return make_record_batch(
        doc_id=batch["doc_id"].take(row_idx),
        start=starts - words.offsets[row_idx],
        length=np.append(
            matches[:, 1] - matches[:, 0], np.full(len(ngram_starts), min_words)
        ),
        digest=pa.concat_arrays(
            [pa.nulls(len(matches), pa.int64()), pa.array(mix(digests).view(np.int64))]
        ),
    )


def _find_matching_runs(
    codes: Ragged, excerpts: pa.Array, min_words: int
) -> np.ndarray:
    """Return the batch-relative word ranges that match an excerpt for at least ``min_words`` words."""
    rows = np.repeat(
        np.arange(len(excerpts)), excerpts.value_lengths().fill_null(0).to_numpy()
    )
    (starts, excerpt_codes), doc_codes = excerpts.flatten().flatten(), codes.rows()
    runs = [np.zeros((0, 2), np.int64)]
    for row, start, excerpt in zip(
        rows, starts.to_pylist(), Ragged.from_binary(excerpt_codes, np.uint32).rows()
    ):
        doc_slice = doc_codes[row][start : start + len(excerpt)]
        runs.append(
            codes.offsets[row]
            + start
            + _find_true_runs(doc_slice == excerpt[: len(doc_slice)], min_words)
        )
    return np.concatenate(runs)


def _count_owned_words(
    words: WordSpans, repeats: pa.Array, min_words: int
) -> np.ndarray:
    """For the window starting at each word, count the words in owned chunks that any copy of it must also contain."""
    chunks = split_into_chunks(words)
    repeat_starts = Ragged.from_lists(repeats)
    is_repeat_start = np.zeros(len(words.starts), bool)
    is_repeat_start[words.offsets[repeat_starts.owners] + repeat_starts.values] = True
    is_owned = (
        chunks.is_first_in_text()
        & ~is_repeat_start[words.offsets[chunks.text] + chunks.start]
    )
    context_start, context_end = chunk_context_ranges(words, chunks)
    return _coverage(
        np.maximum(context_end - min_words, 0),
        context_start + 1,
        len(words.starts),
        chunks.length * is_owned,
    )


def _coverage(
    starts: np.ndarray, ends: np.ndarray, size: int, weights: np.ndarray | int = 1
) -> np.ndarray:
    """Return the total weight of the ranges covering each position."""
    nonempty = starts < ends
    deltas = np.zeros(size + 1, np.int64)
    weights = np.broadcast_to(weights, starts.shape)[nonempty]
    np.add.at(deltas, starts[nonempty], weights)
    np.subtract.at(deltas, ends[nonempty], weights)
    return np.cumsum(deltas[:-1])


def _remove_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    words = WordSpans.of(texts)
    starts, lengths = (field.to_numpy() for field in runs.flatten().flatten())
    starts = starts + np.repeat(
        words.offsets[:-1], runs.value_lengths().fill_null(0).to_numpy()
    )
    is_repeated = Ragged(
        _coverage(starts, starts + lengths, len(words.starts)) > 0, words.offsets
    )

    cleaned = [None] * len(texts)
    spans = [[] for _ in range(len(texts))]
    removed_words = is_repeated.reduce(dtype=np.int64)
    masks = is_repeated.rows()
    for row in np.flatnonzero(removed_words):
        merged_runs = _find_true_runs(masks[row], 1) + words.offsets[row]
        text_start = words.text_offsets[row]
        byte_ranges = zip(
            words.starts[merged_runs[:, 0]] - text_start,
            words.ends[merged_runs[:, 1] - 1] - text_start,
        )
        cleaned[row], spans[row] = _remove_byte_ranges(
            words.data[text_start : words.text_offsets[row + 1] - 1], list(byte_ranges)
        )
    return make_struct_array(
        text=pa.array(cleaned, pa.binary()).view(pa.string()),
        removed_words=removed_words,
        removed_spans=pa.array(spans, _SPAN_TYPE),
    )


def _find_true_runs(mask: np.ndarray, min_length: int) -> np.ndarray:
    """Return the start and exclusive end of each run of at least ``min_length`` true values."""
    runs = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
    return runs[runs[:, 1] - runs[:, 0] >= min_length]


def _remove_byte_ranges(
    text: bytes, byte_ranges: list[tuple[int, int]]
) -> tuple[bytes, list[tuple[int, int]]]:
    """Return the text with ``byte_ranges`` removed, and the removed spans as ``(start, length)`` in code points.

    The whitespace before or after a removed range is kept, whichever has more newlines. Neither is kept at the
    start or end of the text.
    """
    cleaned = bytearray(text[: byte_ranges[0][0]])
    spans = []
    n_chars = _count_chars(text[: byte_ranges[0][0]])
    for (start, end), (next_start, _) in zip(
        byte_ranges, [*byte_ranges[1:], (len(text), None)]
    ):
        spans.append((n_chars, _count_chars(text[start:end])))
        n_chars += _count_chars(text[start:next_start])
        gap_before = bytearray()
        while cleaned[-1:].isspace():
            gap_before.append(cleaned.pop())
        next_segment = text[end:next_start].lstrip()
        if cleaned and next_segment:
            gap_after = text[end : next_start - len(next_segment)]
            cleaned += max(
                gap_before[::-1], gap_after, key=lambda gap: gap.count(b"\n")
            )
        cleaned += next_segment
    return bytes(cleaned), spans


def _count_chars(text: bytes) -> int:
    return len(text.decode("utf-8", "replace"))
