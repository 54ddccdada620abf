"""Jobs that run the corpus operators on the ``documents``, ``labels`` and ``embeddings`` tables in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from rowgate.llm.embedding_duplicates import find_embedding_duplicates
from rowgate.llm.mixing import mix_sources, cycle_weights
from rowgate.llm.near_duplicates import find_near_duplicates
from rowgate.llm.packing import split_into_pieces, pack_pieces
from rowgate.llm.passages import find_repeated_passages
from rowgate.llm.quality import train_quality_model
from rowgate.llm.shards import write_token_shards
from rowgate.llm.token_counts import TokenCountCache, count_tokens
from rowgate.llm.toxicity import train_toxicity_model
from rowgate.llm.vocabulary import Vocabulary
from rowgate.session import new_run_folder
from rowgate.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_OF_TEXT_ID = 49407
CONTEXT_TOKENS = 2048
PACKED_TOKENS = 4096
PACKED_END_ID = 1
SOURCE_WEIGHTS = cycle_weights(1, 2, 3)


def document_token_counts(
    spark: SparkSession, data_dir: str, *, cache_path: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents over the context length. Without a path, the cache starts empty."""
    cache = TokenCountCache(cache_path or new_run_folder(spark, "count-cache"))
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), Vocabulary.load(TOKENIZER), cache
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix, capped at three epochs."""
    mix = mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, max_epochs=3
    )
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity >= 0.85 on three-word shingles, marking the first per group as kept."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def training_shards(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Write the corpus as shuffled token shards and return an index of sequence locations."""
    shards = write_token_shards(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(TOKENIZER),
        path or new_run_folder(spark, "shards"),
        end_id=END_OF_TEXT_ID,
        sequence_length=CONTEXT_TOKENS,
    )
    return shards.index(spark)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return find_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=50
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document pieces into training sequences, replacing each piece's token ids with a checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = split_into_pieces(
        docs, Vocabulary.load(TOKENIZER), capacity=PACKED_TOKENS, end_id=PACKED_END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=PACKED_TOKENS
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with cosine similarity >= 0.93, marking the first per group as kept."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the training split and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, training_labels(spark, data_dir), "quality")
    return _predict_labels(docs, model.score("text"), threshold=0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the training split and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, training_labels(spark, data_dir), "toxic")
    return _predict_labels(docs, model.score("text"), threshold=0.7)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels for the training split. One third of the documents are held out for evaluation."""
    return read_table(spark, data_dir, "labels").where(~_is_held_out())


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
