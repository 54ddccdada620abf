"""Scaled (FracMinHash) sketches, which keep every shingle hash in the lowest ``1 / scale`` of the hash range.

Whether a shingle is kept depends only on its own hash. A sketch therefore grows with its text, the sketch of a
union is the union of the sketches, and a passage's sketch is a subset of its document's. Unlike fixed-size
sketches, these can estimate containment between texts of very different sizes.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    count,
    explode_outer,
    lit,
    size,
    sort_array,
    transform,
    try_divide,
)

from rowgate.llm.arrays import Ragged
from rowgate.llm.frames import select_id_and_text, deduplicate_by_id, materialize_result
from rowgate.llm.tasks import text_function
from rowgate.llm.words import WordSpans, hash_ngrams

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class ScaledSketcher:
    """Samples about one in ``scale`` distinct shingles of ``shingle_words`` words, after ASCII lowercasing."""

    shingle_words: int = 5
    scale: int = 8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.scale < 1:
            raise ValueError("shingle_words and scale must be positive")

    def sketch(self, text: Column | str) -> Column:
        """Return a text's sampled hashes, sorted. A text shorter than a shingle is one shingle; null has none."""
        return text_function(self._sketch, "array<long>")(text)

    def coarsen(self, sketch: Column) -> Column:
        """Downsample a sketch built with a smaller ``scale`` to this sketcher's scale."""
        return F.filter(sketch, lambda value: value <= _MAX_HASH // self.scale)

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``sketch`` for every row, including duplicates and rows with a null id.

        Identical texts get identical sketches. Null, empty and some very short texts get empty sketches. Other
        columns are ignored, and empty input returns no rows.
        """
        return select_id_and_text(docs).select(
            "doc_id", self.sketch("text").alias("sketch")
        )

    def containment_in_corpus(self, docs: DataFrame, corpus: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``containment``, the estimated fraction of a document's shingles found in ``corpus``.

        The merged corpus sketch is stored as a table rather than an array. Documents with an empty sketch get null.
        Rows of ``docs`` with a null id are dropped and the rest are deduplicated by id.
        """
        corpus_hashes = (
            self.fingerprint(corpus)
            .select(explode_outer("sketch").alias("hash"))
            .distinct()
        )
        corpus_hashes = materialize_result(corpus_hashes, "merged-sketch").withColumn(
            "found", lit(True)
        )
        doc_hashes = self.fingerprint(deduplicate_by_id(docs)).select(
            "doc_id", explode_outer("sketch").alias("hash")
        )
        match_rate = try_divide(count("found"), count("hash"))
        return (
            doc_hashes.join(corpus_hashes, "hash", "left")
            .groupBy("doc_id")
            .agg(match_rate.alias("containment"))
        )

    def _sketch(self, texts: pa.Array) -> pa.Array:
        shingles = hash_ngrams(
            WordSpans.of(texts).hashes(lower=True), self.shingle_words
        )
        hashes = Ragged(shingles.values >> 1, shingles.offsets)
        return (
            hashes.where(hashes.values <= _MAX_HASH // self.scale).tally()[0].to_lists()
        )


def merge(left: Column, right: Column) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(left, right))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of shingles in ``query`` that are also in ``reference``. Null if ``query`` is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity. Null if both sketches are empty."""
    intersection_size = size(array_intersect(left, right))
    return try_divide(intersection_size, size(left) + size(right) - intersection_size)


def as_text(sketch: Column) -> Column:
    """Format a sketch as comma-separated hexadecimal hashes."""
    return array_join(transform(sketch, lambda value: F.hex(value)), ",")
