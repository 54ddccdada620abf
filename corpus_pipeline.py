"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes the full output
of the previous stage. Every stage except the last preserves its input columns, regardless of their names. Text is
never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowgate.llm.frames import materialize_result, scratch_tables
from rowgate.llm.jobs import (
    PACKED_END_ID,
    PACKED_TOKENS,
    SOURCE_WEIGHTS,
    TOKENIZER,
    training_labels,
)
from rowgate.llm.mixing import mix_sources
from rowgate.llm.near_duplicates import drop_near_duplicates
from rowgate.llm.packing import pack_documents
from rowgate.llm.passages import drop_repeated_passages
from rowgate.llm.quality import train_quality_model
from rowgate.llm.vocabulary import Vocabulary
from rowgate.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality rows using a classifier trained on the labelled documents in ``sf_dir``.

    Each row, including duplicates, is classified on its text alone. Null text is treated as an empty string.
    """
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return model.keep_good(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id in each cluster.

    Documents with no words are kept. Rows with a null id are dropped, and duplicate ids are reduced to one row.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur under a lower id, and drop documents emptied as a result.

    Null and empty input texts are kept. Rows with a null id are dropped, and duplicate ids are reduced to one row.
    """
    return drop_repeated_passages(docs, min_words=50)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents (up to 3x, keeping their ids) to match the source weights.

    Null is treated as a separate source. Rows with no words or a null id are dropped; duplicate ids count once.
    """
    return mix_sources(docs, SOURCE_WEIGHTS, max_epochs=3).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence.

    Duplicate rows are packed separately. Null or empty text produces only the end token.
    """
    return pack_documents(
        docs, Vocabulary.load(TOKENIZER), capacity=PACKED_TOKENS, end_id=PACKED_END_ID
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark, "corpus") as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir), "corpus")
